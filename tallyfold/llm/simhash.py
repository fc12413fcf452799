"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012) as Spark expressions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from tallyfold.functions.sql import array_of

MAX_WIDTH = 63
_BLOCK_COUNT = 4
_BLOCK_BITS = 16


def with_fingerprint(windows: DataFrame) -> DataFrame:
    """Replace ``hashes`` with ``fingerprint``, the bitwise majority of the ``width`` hashes beginning at ``start``.

    Widths must be odd and at most ``MAX_WIDTH``; shorter windows are padded with votes that cancel out. All 64 bit
    positions are counted in parallel by a tree of full adders, whose final carry is set when a count reaches 32. This
    costs five bitwise operations per word and, unlike ``aggregate``, supports code generation.
    """
    passthrough_columns = [column for column in windows.columns if column != "hashes"]
    votes = [
        f"if({index} < width, get(hashes, start + {index}), NULL)"
        for index in range(MAX_WIDTH)
    ]
    # terms[k] holds the bit vectors of weight 2 ** k that are still to be added.
    terms = [[f"coalesce({vote}, {-(index % 2)}L)" for index, vote in enumerate(votes)]]
    terms += [[] for _ in range(MAX_WIDTH.bit_length() - 1)]
    while not terms[-1]:
        next_terms = [[] for _ in terms]
        for weight, pending in enumerate(terms[:-1]):
            triples_end = len(pending) // 3 * 3
            next_terms[weight] += pending[triples_end:]
            for a, b, c in zip(
                pending[0:triples_end:3],
                pending[1:triples_end:3],
                pending[2:triples_end:3],
            ):
                next_terms[weight].append(f"{a} ^ {b} ^ {c}")
                next_terms[weight + 1].append(f"({a} & {b}) | ({c} & ({a} ^ {b}))")
        terms = [
            [f"bits_{weight}_{index}" for index in range(len(exprs))]
            for weight, exprs in enumerate(next_terms)
        ]
        aliased_terms = (
            f"{term} AS {name}"
            for exprs, names in zip(next_terms, terms)
            for term, name in zip(exprs, names)
        )
        windows = windows.selectExpr(*passthrough_columns, *aliased_terms)
    return windows.selectExpr(*passthrough_columns, f"{terms[-1][0]} AS fingerprint")


def explode_index_keys(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one row per ``block_key`` needed to match probes within Hamming distance ``radius``."""
    masks_expr = array_of(
        f"{block << _BLOCK_BITS | flip_mask}L"
        for block, flip_mask in _block_flip_masks(radius)
    )
    block_expr = f"int(shiftright(change, {_BLOCK_BITS}))"
    key_expr = f"(shiftrightunsigned(fingerprint, {block_expr} * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}) ^ change"
    exploded = fingerprints.selectExpr("*", f"explode({masks_expr}) AS change")
    return exploded.selectExpr(*fingerprints.columns, f"{key_expr} AS block_key")


def explode_probe_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each row into one row per fingerprint block, packing the block's index and bits into ``block_key``."""
    bits_expr = (
        f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    blocks = fingerprints.selectExpr(
        "*", f"explode(sequence(0, {_BLOCK_COUNT - 1})) AS block"
    )
    return blocks.selectExpr(
        *fingerprints.columns,
        f"shiftleft(bigint(block), {_BLOCK_BITS}) | ({bits_expr}) AS block_key",
    )


def keys_per_fingerprint(radius: int) -> int:
    return len(_block_flip_masks(radius))


def _block_flip_masks(radius: int) -> list[tuple[int, int]]:
    """Return every ``(block, flip_mask)`` pair to index for the given Hamming radius.

    A budget of ``radius + 1`` bits is split across the blocks. By the pigeonhole principle, fingerprints within the
    radius differ in at least one block by fewer bits than that block's budget, and the index contains that variant.
    """
    return [
        (block, sum(1 << bit for bit in bits))
        for block in range(_BLOCK_COUNT)
        for flip_count in range(len(range(block, radius + 1, _BLOCK_COUNT)))
        for bits in combinations(range(_BLOCK_BITS), flip_count)
    ]
