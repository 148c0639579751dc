"""Compact document fingerprints from which Jaccard similarity can be estimated. Built-in functions only.

Each shingle is hashed once, and the hash's top bits choose one of several bins, each of which keeps its minimum (Li,
Owen and Zhang, "One Permutation Hashing", 2012). An empty bin borrows from the first filled one in a random order of
its own (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low bits per
bin are stored, and the estimate is corrected for bins that agree by chance (Li and König, "b-Bit Minwise Hashing").
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import let
from tillhouse.llm.frames import null_to_empty, stash_columns, restore_columns

_QUICK_PROBES = 16


@dataclass(frozen=True)
class Fingerprinter:
    """The layout of a fingerprint. Only fingerprints of the same layout can be compared.

    The default takes 128 bytes, and its estimates have a standard error of at most 0.035.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole longs, with at most 16 bits"
            )

    def of(self, text: Column | str) -> Column:
        """The fingerprint of a whole text, as an array of longs.

        Words are lower-cased and split at ASCII white space. A text with too few words for a shingle is one
        shingle, so null, empty and blank texts share a fingerprint that is unlike any other.
        """
        words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\S+"), 0)
        return let(
            let(self._bin_minima(let(words, self._shingle_hashes)), self._densified),
            self._packed,
        )

    def similarity(self, one: Column | str, other: Column | str) -> Column:
        """The estimated Jaccard similarity of two texts' shingles, from 0 to 1; null if a fingerprint is."""
        lowest_bits = sum(1 << place for place in range(0, 64, self.bits))

        def differing_bins(count: Column, difference: Column) -> Column:
            folded = difference
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(difference, shift))
            return count + F.bit_count(
                folded.bitwiseAND(lowest_bits if self.bits > 1 else -1)
            )

        differences = F.zip_with(one, other, lambda left, right: left.bitwiseXOR(right))
        share = F.aggregate(differences, F.lit(0), differing_bins) / self.bins
        estimate = 1 - share / (1 - 2.0**-self.bits)
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        """A hash has 63 bits: those of its bin, and below them these."""
        return 64 - self.bins.bit_length()

    def _shingle_hashes(self, words: Column) -> Column:
        def hashed(start: Column) -> Column:
            shingle = [F.get(words, start + step) for step in range(self.shingle_words)]
            return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *shingle), 1)

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            hashed,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Each bin's smallest hash, or null. One sort does it, once each bin's ceiling is mixed in to close the bin."""
        ceiling = (1 << self._value_bits) - 1
        ceilings = F.sequence(F.lit(ceiling), F.lit((1 << 63) - 1), F.lit(ceiling + 1))

        def is_ceiling(value: Column) -> Column:
            return value.bitwiseAND(ceiling) == ceiling

        def openers(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda _, place: (place == 0) | is_ceiling(F.get(ordered, place - 1)),
            )

        firsts = let(F.sort_array(F.concat(hashes, ceilings)), openers)
        return F.transform(firsts, lambda first: F.when(~is_ceiling(first), first))

    def _densified(self, minima: Column) -> Column:
        """Fill the empty bins. A bin's order is some random probes and then a shuffle of all bins, so it ends."""

        def filled_from(donors: Column) -> Column:
            def own_or_borrowed(minimum: Column, place: Column) -> Column:
                def ranked(donor: Column) -> Column:
                    donor_bin = F.shiftright(donor, self._value_bits)
                    return (
                        F.xxhash64(place, donor_bin)
                        .bitwiseAND(-self.bins)
                        .bitwiseOR(donor_bin)
                    )

                probes = [
                    F.xxhash64(place, F.lit(attempt))
                    for attempt in range(_QUICK_PROBES)
                ]
                probes.append(F.array_min(F.transform(donors, ranked)))
                return F.coalesce(
                    minimum,
                    *[
                        minima[probe.bitwiseAND(self.bins - 1).cast("int")]
                        for probe in probes
                    ]
                )

            return F.transform(minima, own_or_borrowed)

        return let(F.filter(minima, lambda minimum: minimum.isNotNull()), filled_from)

    def _packed(self, values: Column) -> Column:
        """The low bits of each bin. They are rehashed with its place, or bins with one donor would collide together."""
        per_long = 64 // self.bits

        def appended(packed: Column, place: Column) -> Column:
            low_bits = F.xxhash64(values[place], place).bitwiseAND((1 << self.bits) - 1)
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(per_long)),
            lambda first: F.aggregate(
                F.sequence(first, first + per_long - 1), F.lit(0).cast("long"), appended
            ),
        )


def with_fingerprints(
    documents: DataFrame, layout: Fingerprinter | None = None, text: str = "text"
) -> DataFrame:
    """Add each text's `fingerprint`, without a shuffle. Equal texts get equal ones, whatever the other columns hold."""
    fingerprinted = stash_columns(
        documents, fingerprint=(layout or Fingerprinter()).of(text)
    )
    return restore_columns(fingerprinted, documents, fingerprint=F.col("fingerprint"))


def to_hex(fingerprint: Column | str) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )
