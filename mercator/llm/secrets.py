"""Secrets in texts: credential patterns, and strings as random as a key.

All of it is built from SQL functions, row by row and without a shuffle. The
patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. Other candidate strings are judged by the Shannon
entropy of a window that slides over them: the counts of its characters are
updated by the one that enters and the one that leaves, never counted
anew, and what counts as random depends on the character class. An
allow-list names strings that look random but are no secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED_CHARS = 6

#: Runs of key characters that hold both a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
#: Character classes, the first that fits counts, and the bits per character that a window must reach.
#: Of random strings of a class, 99% reach them in a single window. Words of one letter case joined by
#: signs, as in addresses of web pages, come close to random strings and need more.
CLASSES = (
    ("^([0-9a-f]+|[0-9A-F]+)$", 2.9),
    ("^([a-z2-7]+|[A-Z2-7]+)$", 3.34),
    ("^([a-z0-9]+|[A-Z0-9]+)$", 3.4),
    ("[a-z].*[A-Z]|[A-Z].*[a-z]", 3.64),
    ("", 3.9),
)
#: Candidates that are no secrets: sample values, counted-up alphabets, unique ids and paths.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy|x{6}",
    r"(?i)abcdefgh|12345678|qwertyui",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^/?([A-Za-z_-]+/){2,}",
)

_SPAN = "struct<start:int,kind:int,end:int,found:string>"
#: Results that a list takes before a new one is begun.
_SLICE = 256
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _scan(items: Column, start: Column, step, kind: str) -> Column:
    """What ``step`` makes of each item and the state before it, as (state, list of 0 or 1 results), all in one list.

    Lists are copied when they grow, so results are gathered in slices of
    bounded length, which are joined once at the end.
    """
    slices = F.transform(
        F.when(F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1, F.lit(_SLICE))).otherwise(F.array().cast("array<int>")),
        lambda i: F.slice(items, i + 1, _SLICE),
    )
    none = F.array().cast(f"array<{kind}>")

    def add(state: Column, item: Column) -> Column:
        after = lambda made: F.struct(made["state"].alias("state"), F.concat(state["made"], made["made"]).alias("made"))
        return _bind(step(state["state"], item), after)

    def add_slice(state: Column, part: Column) -> Column:
        whole = F.aggregate(part, F.struct(state["state"].alias("state"), none.alias("made")), add)
        return _bind(whole, lambda w: F.struct(w["state"].alias("state"), F.concat(state["made"], F.array(w["made"])).alias("made")))

    first = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("made"))
    return F.aggregate(slices, first, add_slice, lambda state: F.flatten(state["made"]))


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Start, kind, end and text of every match that ``keep`` accepts, positions in code points.

    The text between matches and the matches themselves come as two lists,
    and their lengths add up to the positions.
    """
    pieces = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(at: Column, piece: Column) -> Column:
        start = at + piece["gap"]
        end = start + F.length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("found")))
        return F.struct(end.alias("state"), (span if keep is None else F.when(keep(piece["match"]), span).otherwise(none)).alias("made"))

    def place(found: Column) -> Column:
        pairs = F.zip_with(
            F.slice(found["gaps"], F.lit(1), F.size(found["matches"])),
            found["matches"],
            lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
        )
        return _bind(pairs, lambda p: _scan(p, F.lit(0), step, _SPAN))

    return F.when(text.rlike(pattern), _bind(pieces, place)).otherwise(none)


def _apart(spans: Column, random: int) -> Column:
    """Sorted spans without those of kind ``random`` that overlap another kind.

    One pass from the left knows how far the other spans so far reach, one from
    the right where the next of them starts.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def from_left(reach: Column, span: Column) -> Column:
        other = span["kind"] != random
        made = F.when(other | (span["start"] >= reach), F.array(span)).otherwise(none)
        return F.struct(F.when(other, F.greatest(reach, span["end"])).otherwise(reach).alias("state"), made.alias("made"))

    def from_right(next_start: Column, span: Column) -> Column:
        other = span["kind"] != random
        made = F.when(other | (span["end"] <= next_start), F.array(span)).otherwise(none)
        return F.struct(F.when(other, span["start"]).otherwise(next_start).alias("state"), made.alias("made"))

    left = _scan(spans, F.lit(0), from_left, _SPAN)
    return _bind(F.reverse(left), lambda s: F.reverse(_scan(s, F.lit(2**31 - 1), from_right, _SPAN)))


def window_bits(candidate: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``WINDOW`` neighbouring characters.

    With n of a character in the window, the entropy is log2 of the window's
    size less the mean of n log2 n, so each step changes two terms at most.
    """
    term = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)])

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            def move(at: Column) -> Column:
                counts, enters, leaves = state["counts"], at["enters"], at["leaves"]
                more, less = counts[enters], counts[F.greatest(leaves, F.lit(0))]
                change = term[more + 1] - term[more] + F.when(leaves >= 0, term[less - 1] - term[less]).otherwise(0.0)
                total = state["total"] + F.when(enters == leaves, 0.0).otherwise(change)
                return F.struct(
                    F.transform(
                        counts, lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int")
                    ).alias("counts"),
                    total.alias("total"),
                    F.when(i >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
                )

            leaves = F.when(i >= WINDOW, codes[F.greatest(i - WINDOW, F.lit(0))]).otherwise(F.lit(-1))
            return _bind(F.struct(codes[i].alias("enters"), leaves.alias("leaves")), move)

        start = F.struct(
            F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(WINDOW * math.log2(WINDOW)).alias("least"),
        )
        positions = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(positions, start, step, lambda state: F.lit(math.log2(WINDOW)) - state["least"] / WINDOW)

    return _bind(F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1), slide)


def _is_random(candidate: Column) -> Column:
    """Whether a candidate is random enough for its character class and not on the allow-list."""
    least = F.coalesce(*[F.when(candidate.rlike(pattern), bits) for pattern, bits in CLASSES])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    return ~allowed & (window_bits(candidate) >= least)


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the secrets of each whole text, as sorted spans in code points, ends exclusive.

    ``base`` holds what the patterns find. ``spans`` adds random strings that
    touch none of those. A null or empty text has no secrets. Time grows in
    proportion to a text's matches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def assigned(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGN, 1)) >= MIN_ASSIGNED_CHARS

    patterns = F.concat(_spans(text, ASSIGN, 0, assigned), _spans(text, ACCESS, 1), _spans(text, HEX, 2))

    def with_random(base: Column) -> Column:
        def merge(random: Column) -> Column:
            both = _bind(F.array_sort(F.concat(base, random)), lambda spans: _apart(spans, KINDS.index("random")))
            return F.struct(base.alias("base"), F.when(F.size(random) > 0, both).otherwise(base).alias("spans"))

        return _bind(_spans(text, CANDIDATE, 3, _is_random), merge)

    found = _bind(F.array_sort(patterns), with_random)
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.base", "found.spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
