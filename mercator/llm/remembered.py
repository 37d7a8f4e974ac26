"""A bounded memory for results that depend on a short text only."""

from __future__ import annotations

#: Entries that a memory takes before it is set aside.
MAX_REMEMBERED = 1 << 19
_LONGEST_REMEMBERED = 64


class Remembered(dict):
    """Results by text, made when a text is first asked for.

    A full memory is set aside and started anew; texts still in use come back
    from the one set aside. So ``most`` bounds each of the two.
    """

    def __init__(self, make, most: int = MAX_REMEMBERED):
        super().__init__()
        self._make = make
        self._most = most
        self._aside: dict = {}

    def __missing__(self, text: str):
        found = self._aside.get(text)
        if found is None:
            found = self._make(text)
        if len(text) <= _LONGEST_REMEMBERED:
            if len(self) >= self._most:
                self._aside = dict(self)
                self.clear()
            self[text] = found
        return found
