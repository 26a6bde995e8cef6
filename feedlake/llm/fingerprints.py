"""Compact document fingerprints using one-permutation MinHash, as native column expressions.

Each shingle is hashed once. The leading bits of the hash select a bin, and each bin keeps its
minimum (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava,
2017), and only the lowest bits of each minimum are stored (b-bit MinHash; Li and König, 2010).
No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.llm.expressions import WORD, let


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints.

    Fingerprints are only comparable if they were computed with the same settings.

    Attributes:
        bins: Number of MinHash bins, a power of two. The error scales as 1 / sqrt(bins).
        bits: Number of low-order bits stored per bin: 1, 2, 4, 8 or 16.
        shingle_words: Shingle length in lowercased, whitespace-separated words.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "bins must be a power of two, and bits one of 1, 2, 4, 8 and 16"
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint needs 64 bits or more, and a shingle one word or more"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a text as a non-null, bit-packed array of longs.

        A text shorter than the shingle length is treated as a single shingle, so null, empty and
        blank texts all have the same fingerprint. The result depends only on the text, so
        duplicate rows get identical fingerprints.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0
        )
        hashes = F.sort_array(let(words, self._shingle_hashes))
        min_hashes = let(hashes, self._bin_minima)
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints.

        The estimate is corrected for random collisions in the low bits of unrelated hashes. The
        result is between 0 and 1, or null if either fingerprint is null.
        """
        mismatches_per_long = F.zip_with(left, right, self._differing)
        mismatches = F.aggregate(
            mismatches_per_long, F.lit(0), lambda acc, count: acc + count
        )
        collision_prob = 0.5**self.bits
        estimate = (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob)
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        last_start = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start)
        return F.transform(
            starts, lambda pos: F.xxhash64(F.slice(words, pos, self.shingle_words))
        )

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length())

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(
                self._bin(F.get(sorted_hashes, index - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Fill empty bins by optimal densification and return the low bits of every bin.

        Each empty bin has its own pseudorandom probe sequence, identical for all texts, and copies
        from the first non-empty bin in it, i.e. the one with the lowest probe rank. The copy is
        rehashed with the target bin id; otherwise the many copies in a short text would all share
        the same few bits.
        """
        low_bits_mask = (1 << self.bits) - 1

        def fill_empty_bin(empty_bin: Column) -> Column:
            def probe_key(min_hash: Column, index: Column) -> Column:
                return (
                    F.xxhash64(empty_bin, self._bin(min_hash)).bitwiseAND(-self.bins)
                    + index
                )

            source_index = F.array_min(F.transform(min_hashes, probe_key)).bitwiseAND(
                self.bins - 1
            )
            return F.xxhash64(empty_bin, min_hashes[source_index.cast("int")])

        def build_signature(filled_bins: Column) -> Column:
            def get_bin_value(bin_id: Column) -> Column:
                bin_min = F.get(
                    min_hashes, (F.array_position(filled_bins, bin_id) - 1).cast("int")
                )
                return F.coalesce(bin_min, fill_empty_bin(bin_id)).bitwiseAND(
                    low_bits_mask
                )

            return F.transform(
                F.sequence(F.lit(0).cast("long"), F.lit(self.bins - 1)), get_bin_value
            )

        return let(F.transform(min_hashes, self._bin), build_signature)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, bins_per_long),
                F.lit(0).cast("long"),
                lambda acc, value: F.shiftleft(acc, self.bits).bitwiseOR(value),
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)), pack
        )

    def _differing(self, left: Column, right: Column) -> Column:
        """Count the packed values that differ between two longs."""
        diff_bits = left.bitwiseXOR(right)
        shifted = [F.shiftrightunsigned(diff_bits, shift) for shift in range(self.bits)]
        diff_flags = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
        if self.bits == 1:
            return F.bit_count(diff_flags)
        return F.bit_count(
            diff_flags.bitwiseAND(sum(1 << pos for pos in range(0, 64, self.bits)))
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_chunks = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))
