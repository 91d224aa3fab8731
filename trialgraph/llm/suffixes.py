"""Removal of passages that stand earlier in the corpus, by a distributed sort of suffixes.

Not every suffix needs sorting.  In each 100-byte window one position, the
anchor, is chosen by the window's own bytes, so equal windows choose equal
anchors.  Windows with one anchor overlap and form one string, sorted as the
suffix from the anchor on, followed by the part before it.

1. Anchors whose first 32 bytes stand nowhere else are set aside: such a
   prefix tells a suffix from all others, so nothing more of it is sent.
2. Every run of texts sorts its remaining suffixes and front-codes them: a
   suffix is sent as the length of the prefix it shares with the one before,
   and the rest.
3. Runs are dealt by the first 32 bytes and merged with loser trees that
   keep the known common prefixes and compare only what follows them.
4. Equal strings are then neighbours: all but the earliest are repeats.
   Strings that share a prefix but differ are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import read_table
from .buffers import GOLDEN, eight_bytes, mixed, ragged, slices, text_bytes
from .components import stored

#: Bytes of a passage that count as a repeat, and of the prefix that suffixes are dealt by.
LENGTH, PREFIX = 100, 32
#: Windows that can share an anchor.
SHARED = LENGTH - PREFIX + 1
#: Bytes of the longest string of windows with one anchor, and of its key with two lengths.
LONGEST = LENGTH + SHARED - 1
KEY = LONGEST + 2
#: Bytes of texts whose suffixes form one sorted run.
RUN_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
#: Suffixes that are merged in one task, about.
PART = 50_000
#: A prefix at more places than this is not kept together: its windows are dealt one by one.
WIDE = 100_000
#: Stands for a missing document id.
NO_ID = -(1 << 63)
BLOCK = ("part long, shared binary, tails binary, doc binary, node binary, start binary, "
         "end binary")


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All anchors of some texts: text number, position, first and last window, prefix hash."""
    n = raw.size - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none, none
    eight = eight_bytes(raw)
    order = ((eight * GOLDEN) >> np.uint64(48)).astype(np.uint32) << np.uint32(16)
    chosen = np.empty(n, np.int64)
    step = (1 << 16) - SHARED
    for a in range(0, n, step):
        z = min(a + step, n)
        low = order[a:z + SHARED - 1] | np.arange(z + SHARED - 1 - a, dtype=np.uint32)
        width = 1
        while 2 * width <= SHARED:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < SHARED:
            low = np.minimum(low[:low.size - (SHARED - width)], low[SHARED - width:])
        chosen[a:z] = (low & np.uint32(0xFFFF)).astype(np.int64) + a
    inside = np.ones(n, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    windows = np.flatnonzero(inside)
    if not windows.size:
        return none, none, none, none, none
    at = chosen[windows]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1])
                                         | (windows[1:] != windows[:-1] + 1)]))
    first, last = windows[new], windows[np.append(new[1:] - 1, windows.size - 1)]
    at = at[new]
    gram = eight[at]
    for k in range(8, PREFIX, 8):
        gram = (gram ^ (gram >> np.uint64(29))) * GOLDEN + eight[at + k]
    text = np.searchsorted(offsets, first, "right") - 1
    return text, at, first, last, mixed(gram).view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct prefixes of every text, and how often each occurs there."""
    for b in batches:
        raw, offsets = text_bytes(b.column(1))
        doc = np.asarray(b.column(0))
        for i, j in slices(offsets, SLICE_BYTES):
            text, *_, gram = anchors(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            order = np.lexsort((gram, text))
            gram, text = gram[order], text[order]
            new = np.ones(gram.size, bool)
            new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
            new = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[new]), pa.array(doc[i + text[new]]),
                 pa.array(np.diff(np.append(new, gram.size)))], names=["gram", "doc", "n"])


def _keys(raw: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One fixed-width row of bytes for each string: from the anchor on, then the part before."""
    out = np.zeros((at.size, KEY), np.uint8)
    right, left = last + LENGTH - at, at - first
    out[:, LONGEST], out[:, LONGEST + 1] = right + 1, left + 1
    column = np.arange(LONGEST)
    for a in range(0, at.size, 8192):
        s = slice(a, a + 8192)
        r = right[s, None]
        where = np.where(column < r, at[s, None] + column, first[s, None] + column - r)
        used = column < r + left[s, None]
        out[s, :LONGEST] = np.where(used, raw[np.where(used, where, 0)], 0)
    return out


def _placed(group: np.ndarray, doc: np.ndarray, node: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Order of strings by group, the earliest first; a place that equal rows share counts once."""
    order = np.lexsort((start, node, doc, group))
    new = np.zeros(order.size, bool)
    new[:1] = True
    for v in (group, doc, node, start):
        new[1:] |= v[order[1:]] != v[order[:-1]]
    return order[new]


def _run(keys: np.ndarray, part: np.ndarray, doc: np.ndarray, node: np.ndarray,
         start: np.ndarray, end: np.ndarray, settled: int) -> Iterator[tuple]:
    """Sort one run and front-code it by part; later copies inside the run are settled here."""
    order = np.argsort(keys.reshape(-1).view(f"S{KEY}"), kind="stable")
    k = keys[order]
    group = np.cumsum(np.concatenate([[0], (k[1:] != k[:-1]).any(axis=1)]))
    first = _placed(group, doc[order], node[order], start[order])
    order, group = order[first], group[first]
    later = np.concatenate([[False], group[1:] == group[:-1]])
    copies = order[later]
    if copies.size:
        d, n, a, z = _joined(doc[copies], node[copies], start[copies], end[copies])
        yield (settled, b"", b"", d.tobytes(), n.tobytes(), a.tobytes(), z.tobytes())
    order = order[~later]
    order = order[np.argsort(part[order], kind="stable")]
    k, p = keys[order], part[order]
    differs = k[1:] != k[:-1]
    shared = np.concatenate([[0], np.where(p[1:] == p[:-1], differs.argmax(axis=1), 0)])
    tails = k[np.arange(KEY) >= shared[:, None]]
    ends = np.concatenate([[0], np.cumsum(KEY - shared)])
    cuts = np.flatnonzero(np.concatenate([[True], p[1:] != p[:-1]]))
    for a, z in zip(cuts, np.append(cuts[1:], p.size)):
        own = order[a:z]
        yield (int(p[a]), shared[a:z].astype(np.uint8).tobytes(), tails[ends[a]:ends[z]].tobytes(),
               doc[own].tobytes(), node[own].tobytes(), start[own].tobytes(), end[own].tobytes())


def _joined(doc, node, start, end) -> tuple[np.ndarray, ...]:
    """Merge overlapping and touching stretches of the same text."""
    order = np.lexsort((start, node, doc))
    doc, node, start, end = doc[order], node[order], start[order], end[order]
    same = (doc[1:] == doc[:-1]) & (node[1:] == node[:-1])
    # Anchors of one text have rising ends, so each stretch only meets the one before.
    new = np.flatnonzero(np.concatenate([[True], ~(same & (start[1:] <= end[:-1]))]))
    return doc[new], node[new], start[new], end[np.append(new[1:] - 1, end.size - 1)]


def _runs(parts: int, wide: int):
    """Cut texts into sorted, front-coded runs of the suffixes listed for each text."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw, offsets = text_bytes(b.column(2))
            doc, node = np.asarray(b.column(0)), np.asarray(b.column(1))
            lists = b.column(3)
            bounds = np.asarray(lists.offsets).astype(np.int64)
            values = lists.values
            grams = np.asarray(values.field("gram"))
            often = np.asarray(values.field("held")) > wide
            for i, j in slices(offsets, RUN_BYTES):
                found = []
                for x, y in slices(offsets[i:j + 1], SLICE_BYTES):
                    x, y = i + x, i + y
                    text, at, first, last, gram = anchors(raw[offsets[x]:offsets[y]],
                                                          offsets[x:y + 1] - offsets[x])
                    found.append((text + x, *(v + offsets[x] for v in (at, first, last)), gram))
                text, at, first, last, gram = map(np.concatenate, zip(*found))
                listed = slice(bounds[i], bounds[j])
                owner = np.repeat(np.arange(i, j), np.diff(bounds[i:j + 1]))
                tag = mixed(grams[listed].view(np.uint64) + owner.astype(np.uint64) * GOLDEN)
                own = mixed(gram.view(np.uint64) + text.astype(np.uint64) * GOLDEN)
                keep = np.isin(own, tag)
                spread = np.isin(own, tag[often[listed]])[keep]
                text, at, first, last, gram = (v[keep] for v in (text, at, first, last, gram))
                part = np.mod(gram, parts)
                if spread.any():
                    # Every window of a very frequent prefix is a string of its own.
                    n = (last - first + 1)[spread]
                    window = np.repeat(first[spread], n) + ragged(n)
                    text = np.concatenate([text[~spread], np.repeat(text[spread], n)])
                    at, first, last = (np.concatenate([v[~spread], window])
                                       for v in (at, first, last))
                    part = np.concatenate([part[~spread], np.full(window.size, -1)])
                if not text.size:
                    continue
                keys = _keys(raw, at, first, last)
                if spread.any():
                    own = part < 0
                    h = np.zeros(own.sum(), np.uint64)
                    for column in np.ascontiguousarray(keys[own][:, :104]).view(np.uint64).T:
                        h = mixed(h * GOLDEN + column)
                    part[own] = parts + (h % np.uint64(parts)).astype(np.int64)
                out = list(_run(keys, part, doc[text], node[text], first - offsets[text],
                                last + LENGTH - offsets[text],
                                2 * parts + int(doc[i]) % parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] + [pa.binary()] * 6)],
                    names=["part", "shared", "tails", "doc", "node", "start", "end"])

    return runs


def unpack(shared: bytes, tails: bytes) -> list[bytes]:
    """The strings of a front-coded run."""
    out, at, before = [], 0, b""
    for s in shared:
        before = before[:s] + tails[at:at + KEY - s]
        at += KEY - s
        out.append(before)
    return out


def merge_runs(runs: list[list[bytes]], shared: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs: yields run, place in it, and the prefix shared with the one before.

    ``shared`` holds each string's common prefix with the one before it in
    its run.  The tree keeps, at every inner node, the loser of a match and
    the prefix it shares with the winner.  Between two strings compared with
    the same last output, the longer common prefix is the smaller string;
    only on a tie are bytes read, from the end of that prefix on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    losers: list[tuple[int, int]] = [(-1, 0)] * size
    place = [0] * len(runs)
    total = sum(map(len, runs))

    def match(a: int, x: int, b: int, y: int) -> tuple[int, int, int, int]:
        """Winner and its prefix with the last output, loser and its prefix with the winner."""
        if a < 0 or b < 0:
            return (b, y, a, x) if a < 0 else (a, x, b, y)
        if x != y:
            return (a, x, b, y) if x > y else (b, y, a, x)
        p, q = runs[a][place[a]], runs[b][place[b]]
        u, v = int.from_bytes(p[x:]), int.from_bytes(q[x:])
        common = KEY - ((u ^ v).bit_length() + 7) // 8
        return (a, x, b, common) if u <= v else (b, x, a, common)

    level = [(i, 0) if i < len(runs) and runs[i] else (-1, 0) for i in range(size)]
    first = size // 2
    while len(level) > 1:
        up = []
        for i in range(0, len(level), 2):
            w, x, lo, y = match(*level[i], *level[i + 1])
            losers[first + i // 2] = (lo, y)
            up.append((w, x))
        level, first = up, first // 2
    run, common = level[0]
    for _ in range(total):
        yield run, place[run], common
        leaf = run
        place[run] += 1
        if place[run] < len(runs[run]):
            common = shared[run][place[run]]
        else:
            run, common = -1, 0
        node = (leaf + size) // 2
        while node:
            run, common, *losers_at = match(run, common, *losers[node])
            losers[node] = tuple(losers_at)
            node //= 2


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """Merge the runs of one part and return the stretches that stand earlier elsewhere."""
    rows = table.to_pylist()
    doc, node, start, end = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows])
                             for c in ("doc", "node", "start", "end"))
    part = rows[0]["part"]
    if part < 2 * parts:
        runs = [unpack(r["shared"], r["tails"]) for r in rows]
        begin = np.cumsum([0, *map(len, runs)])
        merged = [(begin[r] + i, c, runs[r][i])
                  for r, i, c in merge_runs(runs, [r["shared"] for r in rows])]
        order = np.array([m[0] for m in merged])
        common = np.array([m[1] for m in merged])
        keys = np.frombuffer(b"".join(m[2] for m in merged), np.uint8).reshape(-1, KEY)
        doc, node, start, end = doc[order], node[order], start[order], end[order]
        equal = common == KEY
        equal[0] = False
        group, common = np.cumsum(~equal), common[~equal]
        order = _placed(group, doc, node, start)
        doc, node, start, end, keys = doc[order], node[order], start[order], end[order], keys[order]
        equal = np.concatenate([[False], np.diff(group[order]) == 0])
        found = [tuple(v[equal] for v in (doc, node, start, end))]
        if part < parts:
            family = np.cumsum(~(common >= PREFIX))
            many = np.bincount(family)[family] > 1
            one = [v[~equal][many] for v in (doc, node, start)]
            found.append(_window_repeats(keys[~equal][many], family[many], *one))
        doc, node, start, end = map(np.concatenate, zip(*found))
    return pa.table({"doc": doc, "node": node, "start": start, "end": end})


def _window_repeats(keys: np.ndarray, family: np.ndarray, doc: np.ndarray, node: np.ndarray,
                    start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that an earlier string of the same family also has."""
    order = np.lexsort((start, node, doc))
    keys, family, doc, node, start = (v[order] for v in (keys, family, doc, node, start))
    right, left = keys[:, LONGEST].astype(np.int64) - 1, keys[:, LONGEST + 1].astype(np.int64) - 1
    n = right + left - LENGTH + 1
    column = np.arange(LONGEST)
    up = np.cumprod(np.full(LONGEST, GOLDEN), dtype=np.uint64)
    down = np.cumprod(np.full(SHARED, pow(int(GOLDEN), -1, 1 << 64), np.uint64), dtype=np.uint64)
    hashes = []
    for a in range(0, len(keys), 4096):
        s = slice(a, a + 4096)
        lead = left[s, None]
        where = np.where(column < lead, right[s, None] + column, column - lead)
        text = np.take_along_axis(keys[s], np.clip(where, 0, LONGEST - 1), axis=1)
        total = np.zeros((len(text), LONGEST + 1), np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up, axis=1, out=total[:, 1:])
        h = (total[:, LENGTH:] - total[:, :SHARED]) * down
        hashes.append(h[np.arange(SHARED) < n[s, None]])
    owner = np.repeat(np.arange(len(keys)), n)
    window = ragged(n)
    h = mixed(np.concatenate([np.zeros(0, np.uint64), *hashes])
              + mixed(family.astype(np.uint64) + np.uint64(1))[owner])
    again = np.ones(h.size, bool)
    again[np.unique(h, return_index=True)[1]] = False
    owner, window = owner[again], window[again]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1])
                                         | (window[1:] != window[:-1] + 1)])[:owner.size])
    last = np.append(new[1:] - 1, owner.size - 1)[:new.size]
    own = owner[new]
    return doc[own], node[own], start[own] + window[new], start[own] + window[last] + LENGTH


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's repeated stretches and take them out."""
    for b in batches:
        raw, offsets = text_bytes(b.column(2))
        node = np.asarray(b.column(1))
        bounds = np.asarray(b.column(3).offsets)
        values = b.column(3).values
        own, start, end = (np.asarray(values.field(c)) for c in ("node", "start", "end"))
        rows = []
        for i, doc in enumerate(b.column(0).to_pylist()):
            data = raw[offsets[i]:offsets[i + 1]].tobytes()
            s = slice(bounds[i], bounds[i + 1])
            mine = own[s] == node[i]
            spans, kept, at = [], [], 0
            for a, z in sorted(zip(start[s][mine].tolist(), end[s][mine].tolist())):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], z)
                else:
                    spans.append([a, z])
            for a, z in spans:
                kept.append(data[at:a])
                at = z
            left = b"".join([*kept, data[at:]])
            rows.append((None if doc == NO_ID else doc, len(data), len(data) - len(left),
                         [{"start": a, "end": z} for a, z in spans],
                         hashlib.sha256(left).hexdigest(), _whole_characters(data, spans)))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), span, pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, kinds)]
            + b.columns[4:], names=["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256",
                                    "kept_text", *b.schema.names[4:]])


def _whole_characters(data: bytes, spans: list) -> str:
    """What is left as text: a character that a stretch covers only in part stays whole."""
    kept, at = [], 0
    for a, z in spans:
        while a < z and data[a] & 0xC0 == 0x80:
            a += 1
        while z < len(data) and z > a and data[z] & 0xC0 == 0x80:
            z -= 1
        kept.append(data[at:a])
        at = max(a, z)
    return b"".join([*kept, data[at:]]).decode()


def remove_repeats(texts: DataFrame, key: str = "doc_id", text: str = "text",
                   carry: tuple[str, ...] = (), wide: int = WIDE) -> DataFrame:
    """Take out every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a text with a smaller id, or further front in the same
    text.  Returns the id, ``n_bytes``, ``n_removed``, ``spans`` (the removed
    stretches), ``kept_sha256`` of the remaining bytes, ``kept_text``, and
    the columns named in ``carry``, one row for each row of the table.  Null
    texts count as empty.  A missing id comes first.  Rows that share an id
    are told apart by their text; fully equal rows count as one text and get
    equal results.  An empty table gives no rows.
    """
    doc = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    rows = texts.select(doc.alias("doc"), F.xxhash64(text).alias("node"),
                        F.coalesce(text, F.lit("")).alias("text"),
                        *[F.col(c).alias(f"__{c}") for c in carry])
    found = rows.select("doc", "text").mapInArrow(
        _prefixes, "gram long, doc long, n long").repartition("gram")
    # One exchange serves the count and the join; the smallest document only keeps it the same.
    held = found.groupBy("gram").agg(F.sum("n").alias("held"), F.min("doc").alias("__d")
                                     ).where("held > 1 AND __d IS NOT NULL").select("gram", "held")
    listed = stored(found.join(held.hint("shuffle_hash"), "gram").groupBy("doc").agg(
        F.collect_set(F.struct("gram", "held")).alias("grams")), "prefixes")
    total = listed.agg(F.coalesce(F.sum(F.size("grams")), F.lit(0))).first()[0]
    parts = max(1, -(-total // PART))

    blocks = rows.join(listed, "doc").select("doc", "node", "text", "grams").mapInArrow(
        _runs(parts, wide), BLOCK)
    repeats = blocks.groupBy("part").applyInArrow(
        lambda t: _repeats(t, parts), "doc long, node long, start long, end long")
    spans = repeats.groupBy("doc").agg(F.collect_list(F.struct("node", "start", "end"))
                                       .alias("repeats"))
    none = F.array().cast("array<struct<node:long,start:long,end:long>>")
    joined = rows.join(spans, "doc", "left").select(
        "doc", "node", "text", F.coalesce("repeats", none).alias("repeats"),
        *[F.col(f"__{c}").alias(c) for c in carry])
    kinds = "".join(f", `{c}` {texts.schema[c].dataType.simpleString()}" for c in carry)
    return joined.mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>,"
        " kept_sha256 string, kept_text string" + kinds)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document repeats of earlier ones."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256")
