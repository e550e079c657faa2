"""Fill-in-the-middle training texts: a middle part moves to the end, behind markers.

A model that reads such texts learns to write what belongs between a given
beginning and a given end. The bytes of a whole batch of texts are moved at
once: each part of a text has one displacement, a running sum over the parts'
first bytes spreads it to all bytes, and one numpy assignment puts them in place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from outagelens.llm.storage import limit_batches
from outagelens.llm.terms import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = 3  # bytes of a marker
#: Of 100 documents, so many stay plain, and so many of the others have their suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def move_middles(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with their fill-in-the-middle text as ``output``.

    Two cuts between any two characters, drawn from a hash of seed and id, divide
    each text into prefix, middle and suffix. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain`` (the text as it is). ``n`` counts the
    text's characters (code points), ``prefix_chars`` and ``middle_chars`` those of the parts.

    An empty or null text, and one that holds a marker, stays plain; null counts as
    empty. A null id is cut as the empty id. Rows with equal ids and texts get equal outputs.
    Columns of ``docs`` with one of the five new names are replaced.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    n = F.length(text).cast("long")
    cuts = [draw[k] % (n + 1) for k in range(2)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (n == 0) | marked | (draw[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draw[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    parts = {
        "n": n,
        "form": form,
        "prefix_chars": F.when(~plain, F.least(*cuts)),
        "middle_chars": F.when(~plain, F.greatest(*cuts) - F.least(*cuts)),
    }
    cut = docs.select(*_without(docs, [*parts, "output"]), F.struct(text.alias("text"), *[c.alias(k) for k, c in parts.items()]).alias("output"))
    at = {k: F.col(f"output.{k}") for k in parts}
    moved = _moved(F.col("output.text"), at["form"], F.coalesce("output.prefix_chars", F.lit(0)), F.coalesce("output.middle_chars", F.lit(0)))
    return cut.select(*_without(cut, ["output"]), *[c.alias(k) for k, c in at.items()], moved.alias("output"))


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`move_middles` got, rebuilt from its output and form alone."""
    return _restored(F.col(output), F.col(form))


def _without(docs: DataFrame, names: list[str]) -> list[Column]:
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c.lower() not in names]


def _texts_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _places(begins: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions its own value plus the move of the part that holds it.

    Parts are given in order by their first position; where several begin at one, the last holds it.
    """
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(moves, prepend=0))
    steps[1:] += 1
    return np.cumsum(steps[:size], out=steps[:size])


@F.arrow_udf(StringType())
def _moved(text: pa.Array, form: pa.Array, prefix: pa.Array, middle: pa.Array) -> pa.Array:
    data, bounds = text_bytes(text)
    form = form.to_numpy(zero_copy_only=False).astype(str)
    plain, suffix_first = form == "plain", form == "spm"
    # Where each text is cut, in bytes: characters begin at every byte but those that continue one.
    begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(begins, bounds[:-1])
    cut = begins[first + prefix.to_numpy()]
    resume = begins[first + prefix.to_numpy() + middle.to_numpy()]
    sizes = np.diff(bounds) + np.where(plain, 0, 3 * MARK)
    ends = np.append(0, np.cumsum(sizes))
    before, after = cut - bounds[:-1], bounds[1:] - resume
    to_prefix = ends[:-1] + np.where(suffix_first, after + 2 * MARK, MARK)
    to_suffix = ends[:-1] + np.where(suffix_first, MARK, before + 2 * MARK)
    to_middle = ends[:-1] + before + after + 3 * MARK
    parts = np.stack([bounds[:-1], cut, resume], axis=1)
    moves = np.where(plain[:, None], (ends - bounds)[:-1, None], np.stack([to_prefix, to_middle, to_suffix], axis=1) - parts)
    out = np.zeros(ends[-1], np.uint8)
    out[_places(parts.ravel(), moves.ravel(), len(data))] = data
    for mark, at in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        out[at[~plain, None] + np.arange(-MARK, 0)] = np.frombuffer(mark.encode(), np.uint8)
    return _texts_of(out, ends)


@F.arrow_udf(StringType())
def _restored(output: pa.Array, form: pa.Array) -> pa.Array:
    data, bounds = text_bytes(output)
    form = form.to_numpy(zero_copy_only=False).astype(str)
    plain, suffix_first = form == "plain", form == "spm"
    letters = np.frombuffer("".join(m[1] for m in (PREFIX, SUFFIX, MIDDLE)).encode(), np.uint8)
    mark = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], letters))
    owner = np.searchsorted(bounds, mark, side="right") - 1
    mark = mark[~plain[owner] & (mark + MARK <= bounds[owner + 1])].reshape(-1, 3)
    # The parts in the order of the text: where each begins in the output, and its length.
    moved = np.flatnonzero(~plain)
    one, two, middle = (mark + MARK).T
    sizes = np.stack([mark[:, 1] - one, mark[:, 2] - two, bounds[moved + 1] - middle], axis=1)
    turn = suffix_first[moved]
    begin = np.tile(bounds[:-1, None], 3)
    length = np.stack([np.diff(bounds), 0 * bounds[1:], 0 * bounds[1:]], axis=1)
    begin[moved] = np.stack([np.where(turn, two, one), middle, np.where(turn, one, two)], axis=1)
    length[moved] = np.stack([np.where(turn, sizes[:, 1], sizes[:, 0]), sizes[:, 2], np.where(turn, sizes[:, 0], sizes[:, 1])], axis=1)
    ends = np.append(0, np.cumsum(length.ravel()))
    back = data[_places(ends[:-1], begin.ravel() - ends[:-1], ends[-1])]
    return _texts_of(back, ends[::3])
