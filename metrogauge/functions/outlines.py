"""Edit-distance lower bounds for groups of strings.

The *signature* of a group of equal-length strings holds the set of characters seen at each
position. Every string in the group matches the signature, so the signature's edit distance to
another string is a lower bound for the whole group. Computing it takes one step per character, with
each column of the dynamic programming matrix encoded in two bit vectors (Myers, "A fast bit-vector
algorithm for approximate string matching", JACM 1999).

A signature too long for one bit vector is split into *bands*. Any alignment of the full signature
aligns each band with some substring, so the sum of the band distances is also a lower bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import let

# Characters are hashed to their low five bits. Collisions can only lower the bound.
_NUM_SYMBOLS = 32
# Each bit vector must leave room for a carry within a signed 64-bit integer.
_POSITIONS_PER_BAND = 62


def _bitwise_or_all(masks: Column) -> Column:
    return F.aggregate(
        masks, F.lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
    )


def _bit_mask(pos: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), pos)


def build_signature(texts: Column) -> Column:
    """Build the signature of equal-length strings: per-position ``symbols``, bitmask ``bands``."""

    def symbols_at(arrays: Column, pos: Column) -> Column:
        return F.array_distinct(
            F.transform(arrays, lambda arr: F.ascii(arr[pos]) % _NUM_SYMBOLS)
        )

    def build_match_mask(symbol: Column, symbols: Column) -> Column:
        def to_bit(symbol_set: Column, pos: Column) -> Column:
            return F.when(
                F.array_contains(symbol_set, symbol), _bit_mask(pos)
            ).otherwise(0)

        return _bitwise_or_all(F.transform(symbols, to_bit))

    def build_band(symbols: Column) -> Column:
        alphabet = F.sequence(F.lit(0), F.lit(_NUM_SYMBOLS - 1))
        match_masks = F.transform(
            alphabet, lambda symbol: build_match_mask(symbol, symbols)
        )
        return F.struct(F.size(symbols).alias("length"), match_masks.alias("places"))

    def to_signature(symbols: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(symbols), F.lit(_POSITIONS_PER_BAND))
        bands = F.transform(
            starts,
            lambda start: let(F.slice(symbols, start, _POSITIONS_PER_BAND), build_band),
        )
        return F.struct(symbols.alias("symbols"), bands.alias("bands"))

    char_arrays = F.transform(texts, lambda text: F.split(text, ""))
    return let(
        let(
            char_arrays,
            lambda arrays: F.transform(
                arrays[0], lambda _, pos: symbols_at(arrays, pos)
            ),
        ),
        to_signature,
    )


def min_edit_distance(shorter: Column, longer: Column) -> Column:
    """Return the minimum edit distance from one signature to any substring of another.

    Beyond 62 positions the result is a lower bound, because each band is aligned independently.
    """

    def get_min_distance(state: Column) -> Column:
        return F.least(
            state.lowest, F.bit_count(state.rises) - F.bit_count(state.falls)
        )

    # Bit vectors: vp/vn and hp/hn mark +1/-1 vertical and horizontal deltas, d0 marks zero
    # diagonal deltas, and eq marks matching positions.
    def build_state(vp: Column, vn: Column, min_distance: Column) -> Column:
        return F.struct(
            vp.alias("rises"), vn.alias("falls"), min_distance.alias("lowest")
        )

    def band_distance(match_masks: Column, length: Column, band_mask: Column) -> Column:
        def advance(state: Column, eq: Column) -> Column:
            vp, vn = state.rises, state.falls

            def next_state(d0: Column) -> Column:
                hp = F.shiftleft(vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp))), 1)
                hn = F.shiftleft(vp.bitwiseAND(d0), 1)
                return build_state(
                    hn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(hp))).bitwiseAND(band_mask),
                    hp.bitwiseAND(d0).bitwiseAND(band_mask),
                    get_min_distance(state),
                )

            carry_bits = (eq.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return let(carry_bits.bitwiseOR(eq).bitwiseOR(vn), next_state)

        def get_match_mask(symbol_set: Column) -> Column:
            return _bitwise_or_all(
                F.transform(symbol_set, lambda symbol: match_masks[symbol])
            )

        initial_state = build_state(band_mask, F.lit(0).cast("long"), length)
        return F.aggregate(
            F.transform(longer.symbols, get_match_mask),
            initial_state,
            advance,
            get_min_distance,
        )

    def add_band_distance(acc: Column, band: Column) -> Column:
        def compute_distance(match_masks: Column) -> Column:
            return let(
                _bit_mask(band.length) - 1,
                lambda mask: band_distance(match_masks, band.length, mask),
            )

        return acc + let(band.places, compute_distance)

    return F.aggregate(shorter.bands, F.lit(0), add_band_distance)
