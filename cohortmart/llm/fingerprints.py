"""Document fingerprints as invertible Bloom lookup sketches of sentence digests.

A sketch is a table of cells, of which only those in use are kept. Each digest goes into one cell of each of three
equal parts; a cell has the number of its digests and the XOR of their values and of their checks. Subtracting two sketches cell by cell cancels what
both texts share. A cell left with a single digest reveals it; taking revealed digests out of their other cells
reveals more, until nothing is left. That works while the texts differ in clearly fewer digests than there are cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import let, strip_blanks

PARTS = 3
#: Cells of the stored sketch, and of the larger ones built in turn when peeling fails.
SIZES = (60, 600, 6000)
ROUNDS = 16
#: Lines end sentences, and so do marks before a blank, or at any place in scripts that set no blanks.
SENTENCE_END = r"\n|(?<=[.!?])[ \t\x0B\f\r]+|(?<=[。！？])"
STATE = "struct<cells:array<struct<at:int,n:int,value:bigint,check:int>>,found:array<struct<n:int,value:bigint>>,ended:boolean>"


def sentence_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's sentences; none for NULL, empty or blank texts.

    Whole lines would hide what two texts share when their lines are few or long.
    """
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_END, -1), strip_blanks)
    return F.array_distinct(F.transform(F.filter(pieces, lambda x: x != ""), lambda x: F.xxhash64(x)))


def sketch(digests: Column, cells: int = SIZES[0]) -> Column:
    """The cells in use for a set of digests, by position."""
    return _merged(_cells_of(_signed(digests, 1), cells))


def as_text(cells: Column) -> Column:
    """A sketch as text, equal for texts with the same set of sentences: at.n.value.check in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(
        ".", F.hex(c["at"]), F.hex(c["n"]), F.hex(c["value"]), F.hex(c["check"]))), ":")


def with_difference(texts: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Adds `name`, what two texts don't share: struct(`only_left`, `only_right`), arrays of digests.

    `left` and `right` name columns of digests; `<column>_sketch` holds their stored sketches. When those can't be
    peeled, the difference of larger ones is built from the digests; beyond the largest, the digests themselves are
    compared, so the result is always whole.
    """
    a, b, tried = F.col(left), F.col(right), []
    for k, size in enumerate(SIZES):
        cells = (F.concat(f"{left}_sketch", _negative(F.col(f"{right}_sketch"))) if k == 0
                 else _cells_of(F.concat(_signed(a, 1), _signed(b, -1)), size))
        open_yet = (F.abs(F.size(a) - F.size(b)) <= size) & (F.coalesce(*tried).isNull() if tried else F.lit(True))
        texts = texts.withColumn(f"_cells{k}", F.when(open_yet, _merged(cells)))
        texts = texts.withColumn(f"_peeled{k}", F.when(F.col(f"_cells{k}").isNotNull(), _peel(F.col(f"_cells{k}"), size)))
        peeled = F.col(f"_peeled{k}")
        tried.append(F.when(F.size(peeled["cells"]) == 0, F.struct(
            _side(peeled["found"], 1).alias("only_left"), _side(peeled["found"], -1).alias("only_right"))))
    compared = F.struct(F.array_except(a, b).alias("only_left"), F.array_except(b, a).alias("only_right"))
    steps = [f"_{kind}{k}" for k in range(len(SIZES)) for kind in ("cells", "peeled")]
    return texts.withColumn(name, F.coalesce(*tried, compared)).drop(*steps)


def likeness(difference: Column, left_digests: Column, right_digests: Column) -> Column:
    """Shared digests over all digests, from 0 to 1; 1 for two texts without sentences."""
    only = F.size(difference["only_left"]) + F.size(difference["only_right"])
    both = F.size(left_digests) + F.size(right_digests)
    return F.when(both == 0, F.lit(1.0)).otherwise((both - only) / (both + only))


def _signed(digests: Column, n: int) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("value")))


def _cells_of(entries: Column, size: int) -> Column:
    """One cell in each part for every signed digest (n, value)."""
    part = size // PARTS
    return F.flatten(F.transform(entries, lambda e: F.array(*[F.struct(
        (F.pmod(F.hash(e["value"], F.lit(p)), F.lit(part)) + p * part).alias("at"),
        e["n"].alias("n"), e["value"].alias("value"), F.hash(e["value"]).alias("check"),
    ) for p in range(PARTS)])))


def _negative(cells: Column) -> Column:
    return F.transform(cells, lambda c: c.withField("n", -c["n"]))


def _merged(cells: Column) -> Column:
    """Adds up cells of the same position and leaves out those that come to nothing."""
    def total(same: Column) -> Column:
        return F.when(F.size(same) == 1, F.get(same, F.lit(0))).otherwise(F.struct(
            F.get(same, F.lit(0))["at"].alias("at"),
            F.aggregate(same, F.lit(0), lambda n, c: n + c["n"]).alias("n"),
            F.aggregate(same, F.lit(0).cast("long"), lambda x, c: x.bitwiseXOR(c["value"])).alias("value"),
            F.aggregate(same, F.lit(0), lambda x, c: x.bitwiseXOR(c["check"])).alias("check")))

    def by_position(ordered: Column) -> Column:
        starts = F.filter(
            F.transform(ordered, lambda c, i: F.when(~F.get(ordered, i - 1)["at"].eqNullSafe(c["at"]), i)), lambda i: i.isNotNull())
        return let(starts, lambda s: F.transform(s, lambda start, i: let(
            F.slice(ordered, start + 1, F.coalesce(F.get(s, i + 1), F.size(ordered)) - start), total)))

    return F.filter(let(F.sort_array(cells), by_position), lambda c: (c["n"] != 0) | (c["value"] != 0) | (c["check"] != 0))


def _peel(cells: Column, size: int) -> Column:
    """Takes single digests out of the cells round by round; struct of the cells left and the signed digests found."""
    def step(state: Column) -> Column:
        single = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.hash(c["value"]))),
            lambda c: F.struct(c["n"].alias("n"), c["value"].alias("value")),
        ))
        return F.when(state["ended"], state).otherwise(let(single, lambda s: F.when(
            F.size(s) == 0, state.withField("ended", F.lit(True))).otherwise(F.struct(
                _merged(F.concat(state["cells"], _negative(_cells_of(s, size)))).alias("cells"),
                F.concat(state["found"], s).alias("found"), F.lit(False).alias("ended")))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<n:int,value:bigint>>").alias("found"), F.lit(False)).cast(STATE)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda state, _: step(state))


def _side(found: Column, n: int) -> Column:
    return F.transform(F.filter(found, lambda e: e["n"] == n), lambda e: e["value"])
