"""Document fingerprints that reveal which paragraphs two versions differ in, in SQL functions only.

A fingerprint is an invertible Bloom lookup table. Each distinct paragraph, a line that is not
blank, is hashed to a digest and entered in three cells. A cell has a count, the XOR of its digests
and the XOR of their checksums. Subtracting two tables cancels the shared paragraphs, however many
they are. A cell that is left with one digest gives it away, and peeling that digest from its other
cells frees further ones. If peeling gets stuck, the tables are built again, larger.

Tables are sorted arrays of their non-empty cells. All work is done within a row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm.frames import bind, sanitize_text

# Cells per hash function in a fingerprint. Three times 16 mostly recover 30 paragraphs.
SKETCH_WIDTH = 16

_HASHES, _GROWTH, _ATTEMPTS, _PEELS = 3, 4, 13, 48
_CELL_TYPE = "struct<cell: int, count: int, digest: bigint, checksum: bigint>"


def compare_versions(
    versions: DataFrame, base: str, others: Sequence[str]
) -> DataFrame:
    """Fingerprint the text columns of each row, and compare ``base`` with each of the ``others``.

    Adds ``<name>_fingerprint`` for all of them, and for the others a struct ``<name>_changes``:
    the digests of the paragraphs ``removed`` from the base and ``added`` to it, the table
    ``width`` that recovered them, and their ``likeness``, the share of all their distinct
    paragraphs that both have. Columns that have such a name already are replaced.

    NULL is empty, two texts without paragraphs have likeness 1, and order, repeats and white space
    around paragraphs do not count. Every row stands alone, so repeated rows get equal results.
    """
    texts = F.array(
        *(paragraph_digests(sanitize_text(name)) for name in (base, *others))
    )
    sketched = F.transform(
        texts,
        lambda digests: F.struct(
            digests.alias("digests"), _table(digests).alias("table")
        ),
    )

    def compared(every: Column) -> Column:
        return F.struct(
            F.transform(every, lambda one: _serialize_sketch(one["table"])).alias(
                "fingerprints"
            ),
            F.transform(
                F.slice(every, 2, len(others)),
                lambda other: _reconcile(every[0], other),
            ).alias("changes"),
        )

    # As the output of a generator, the result is computed once for all the columns made from it.
    result = "_" + max(versions.columns, key=len)
    once = F.explode_outer(F.transform(F.array(sketched), compared))
    added = {
        f"{n}_fingerprint": F.col(result)["fingerprints"][i]
        for i, n in enumerate([base, *others])
    }
    added |= {
        f"{name}_changes": F.col(result)["changes"][i] for i, name in enumerate(others)
    }
    return versions.withColumn(result, once).withColumns(added).drop(result)


def paragraph_digests(text: Column) -> Column:
    """The XXH64 digests of a text's distinct paragraphs, without the white space around them."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def compare_fingerprints(base: Column, other: Column) -> Column:
    """The changes between two stored fingerprints; NULL if there are too many to recover."""

    def changes(tables: Column) -> Column:
        entries = F.aggregate(
            tables[0], F.lit(0), lambda total, cell: total + cell["count"]
        )
        negated = F.transform(
            tables[1], lambda cell: cell.withField("count", -cell["count"])
        )
        peeled = _peel(
            _merge_entries(F.concat(tables[0], negated)), F.lit(SKETCH_WIDTH)
        )
        return bind(peeled, lambda found: _summarise_changes(found, entries / _HASHES))

    return bind(F.array(_parse_sketch(base), _parse_sketch(other)), changes)


def _reconcile(base: Column, other: Column) -> Column:
    def attempt(found: Column, width: Column) -> Column:
        # Tables add up, so entering the other's paragraphs negatively subtracts its table.
        negated = F.transform(
            other["table"], lambda cell: cell.withField("count", -cell["count"])
        )
        cells = F.when(
            width == SKETCH_WIDTH, F.concat(base["table"], negated)
        ).otherwise(
            F.concat(
                _cell_entries(base["digests"], width, 1),
                _cell_entries(other["digests"], width, -1),
            )
        )
        return F.when(F.size(found["cells"]) == 0, found).otherwise(
            _peel(_merge_entries(cells), width)
        )

    widths = F.lit([SKETCH_WIDTH * _GROWTH**step for step in range(_ATTEMPTS)])
    untried = _initial_peel_state(F.lit(None).cast(f"array<{_CELL_TYPE}>"), F.lit(0))
    return F.aggregate(
        widths,
        untried,
        attempt,
        lambda found: _summarise_changes(found, F.size(base["digests"])),
    )


def _summarise_changes(found: Column, base_paragraphs: Column) -> Column:
    shared = base_paragraphs - F.size(found["removed"])
    every = base_paragraphs + F.size(found["added"])
    changes = F.struct(
        *(F.sort_array(found[side]).alias(side) for side in ("removed", "added")),
        found["width"].alias("width"),
        F.coalesce(F.try_divide(shared, every), F.lit(1.0)).alias("likeness"),
    )
    return F.when(F.size(found["cells"]) == 0, changes)


def _peel(cells: Column, width: Column) -> Column:
    """Take digests out of a difference of tables until none stands alone in a cell."""

    def lone_digests(state: Column, sign: int) -> Column:
        pure = F.filter(
            state["cells"],
            lambda cell: (cell["count"] == sign)
            & (cell["checksum"] == F.xxhash64(cell["digest"])),
        )
        return F.array_distinct(pure["digest"])

    def take_out(state: Column, removed: Column, added: Column) -> Column:
        undone = F.concat(
            state["cells"],
            _cell_entries(removed, width, -1),
            _cell_entries(added, width, 1),
        )
        return _peel_state(
            _merge_entries(undone),
            F.concat(state["removed"], removed),
            F.concat(state["added"], added),
            width,
            F.size(removed) + F.size(added) == 0,
        )

    def step(state: Column, _: Column) -> Column:
        lone = F.array(lone_digests(state, 1), lone_digests(state, -1))
        peeled = bind(lone, lambda sides: take_out(state, sides[0], sides[1]))
        return F.when(state["stuck"], state).otherwise(peeled)

    return F.aggregate(
        F.array_repeat(F.lit(0), _PEELS), _initial_peel_state(cells, width), step
    )


def _peel_state(*fields: Column) -> Column:
    names = ("cells", "removed", "added", "width", "stuck")
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _initial_peel_state(cells: Column, width: Column) -> Column:
    none = F.array().cast("array<bigint>")
    return _peel_state(cells, none, none, width, F.lit(False))


def _cell_struct(
    cell: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    fields = {"cell": cell, "count": count, "digest": digest, "checksum": checksum}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _table(digests: Column) -> Column:
    return _merge_entries(_cell_entries(digests, F.lit(SKETCH_WIDTH), 1))


def _cell_entries(digests: Column, width: Column, sign: int) -> Column:
    """One entry per digest and hash function; each function has ``width`` cells of its own."""

    def entry(digest: Column, function: int) -> Column:
        place = F.pmod(F.hash(digest, width + function), width)
        return _cell_struct(
            function * width + place, F.lit(sign), digest, F.xxhash64(digest)
        )

    return F.flatten(
        F.transform(digests, lambda d: F.array(*(entry(d, f) for f in range(_HASHES))))
    )


def _merge_entries(entries: Column) -> Column:
    """Add up the entries of each cell, and leave out the cells that cancel to nothing."""

    def add(one: Column, other: Column) -> Column:
        sums = (one[name].bitwiseXOR(other[name]) for name in ("digest", "checksum"))
        return _cell_struct(other["cell"], one["count"] + other["count"], *sums)

    def cells(ordered: Column) -> Column:
        def total(start: Column, end: Column) -> Column:
            zero = F.struct(*[F.lit(0)] * 4).cast(_CELL_TYPE)
            return F.aggregate(
                F.sequence(start, end - 1), zero, lambda cell, i: add(cell, ordered[i])
            )

        edges = F.filter(
            F.sequence(F.lit(0), F.size(ordered)),
            lambda i: ~F.get(ordered, i - 1)["cell"].eqNullSafe(
                F.get(ordered, i)["cell"]
            ),
        )
        return bind(
            edges,
            lambda at: F.transform(
                F.slice(at, 2, F.size(at)), lambda end, i: total(at[i], end)
            ),
        )

    return F.filter(
        bind(F.sort_array(entries), cells),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _serialize_sketch(table: Column) -> Column:
    """Cells as ``cell:count:digest:checksum`` between commas, after the width and a slash."""
    names = ("cell", "count", "digest", "checksum")
    cells = F.transform(
        table, lambda cell: F.concat_ws(":", *(cell[n].cast("string") for n in names))
    )
    return F.concat(F.lit(f"{SKETCH_WIDTH}/"), F.concat_ws(",", cells))


def _parse_sketch(fingerprint: Column) -> Column:
    cells = F.array_remove(F.split(F.substring_index(fingerprint, "/", -1), ","), "")
    parts = F.transform(cells, lambda cell: F.split(cell, ":"))
    return F.transform(
        parts, lambda part: F.struct(*(part[at] for at in range(4))).cast(_CELL_TYPE)
    )
