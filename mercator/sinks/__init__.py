"""Writers for reports, typed tables and stores."""

__all__ = []
