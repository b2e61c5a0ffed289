"""Document fingerprints by winnowing, as built-in expressions inside each row.

The method is that of Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Of every `window` consecutive k-gram hashes the smallest is kept, so two
texts that share a run of `window + k - 1` tokens are certain to share a mark inside it, and runs
of fewer than `k` tokens never count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.llm.arrays import sliding_reduce
from wattline.llm.corpus import find_all, text_or_empty

# Thai, Lao, kana and Han are written without blanks, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"


def with_fingerprints(
    docs: DataFrame, k: int = 4, window: int = 4, tokens: str = WORD_PATTERN
) -> DataFrame:
    """Add each whole text's `fingerprint`."""
    return docs.withColumn(
        "fingerprint", fingerprint(text_or_empty(), k, window, tokens)
    )


def fingerprint(
    text: Column, k: int = 4, window: int = 4, tokens: str = WORD_PATTERN
) -> Column:
    """A text's marks in order: structs of a `position` in tokens, from 0, and a 64-bit `hash`.

    Case, and everything that the `tokens` pattern skips, makes no difference. A text with fewer
    than `k` tokens is one k-gram, and one with fewer than `window` k-grams is one window. A text
    that is null or has no token has no marks.
    """
    found = find_all(F.lower(F.coalesce(text, F.lit(""))), tokens)
    return winnow(
        rolling_hashes(F.transform(found, lambda token: F.xxhash64(token)), k), window
    )


def rolling_hashes(values: Column, k: int) -> Column:
    """The cyclic-polynomial hash of every `k` consecutive 64-bit values.

    Each hash is the one before it, rotated, with one value rolled in and one rolled out. Array
    expressions carry no state along, so that recurrence is evaluated by doubling. A shorter
    array that is not empty is padded with zeros.
    """

    def pad(bound: Column) -> Column:
        missing = F.when(F.size(bound) > 0, k - F.size(bound)).otherwise(0)
        return F.concat(bound, F.array_repeat(F.lit(0).cast("bigint"), missing))

    def roll(left: Column, right: Column, right_width: int) -> Column:
        bits = right_width % 64
        rotated = F.shiftleft(left, bits).bitwiseOR(
            F.shiftrightunsigned(left, 64 - bits)
        )
        return rotated.bitwiseXOR(right)

    return sliding_reduce(bind_value(values, pad), k, roll)


def winnow(hashes: Column, window: int) -> Column:
    """The smallest hash of each window, the rightmost on a tie, once each and with its position."""

    def select(bound: Column) -> Column:
        def smaller(left: Column, right: Column) -> Column:
            return F.when(bound[right] <= bound[left], right).otherwise(left)

        positions = F.transform(bound, lambda _, at: at)
        chosen = F.when(
            F.size(bound).between(1, window - 1),
            F.array(F.aggregate(positions, F.lit(0), smaller)),
        ).otherwise(
            sliding_reduce(
                positions, window, lambda left, right, _: smaller(left, right)
            )
        )
        return F.transform(
            F.array_distinct(chosen),
            lambda at: F.struct(at.alias("position"), bound[at].alias("hash")),
        )

    return bind_value(hashes, select)


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; 1 if neither has a mark."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    either = F.size(F.array_union(one["hash"], other["hash"]))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def format_fingerprint(marks: Column) -> Column:
    """A fingerprint as `position:hash` in hexadecimal, separated by blanks."""
    spelled = F.transform(
        marks,
        lambda mark: F.concat_ws(":", F.hex(mark["position"]), F.hex(mark["hash"])),
    )
    return F.array_join(spelled, " ")
