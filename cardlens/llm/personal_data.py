"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the certain mentions. A skip-chain conditional random field then decides on the uncertain ones,
such as a number written once with and once without its country code: every mention is a node, neighbours in the text
share a weak potential, and mentions with the same digits or the same mailbox name share a strong one however far
apart they are. Loopy message passing carries a certain label to its repetitions, so a document is labelled alike
throughout. The potentials are counted on all documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import read_parquet, table_path

KINDS = ("email", "ip", "card", "phone")
MESSAGE_ROUNDS = 6
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9][0-9 ().-]{5,}[0-9]")
_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{3,}[A-Za-z0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Mention(NamedTuple):
    start: int
    end: int
    #: Index into KINDS, or -1 while it is open.
    kind: int
    #: What mentions of the same thing have in common.
    key: str
    shape: str


class Potentials(NamedTuple):
    """Log potentials over the labels (KINDS and, last, ordinary text)."""

    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    neighbours: np.ndarray
    repeated: np.ndarray


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all strict matches, leftmost first and without overlaps within a kind."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAILBOX:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, done, 0))
        at = text.find("@", max(done, at + 1))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
            spans.append((*found.span(), 1))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12:
            digits = _NOT_DIGITS.sub("", found[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*found.span(), 2))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", found[0])) <= 15:
                spans.append((*found.span(), 3))
    return sorted(spans, key=lambda span: (span[0], span[2]))


def _shape(value: str) -> str:
    """Runs of digits by length, letters as one sign, the rest as it is; a leading country code is left out."""
    value = re.sub(r"^\+[0-9]{1,2}[ .-]", "", value)
    return re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", lambda run: str(min(len(run[0]), 20)) + "d", value))[:40]


def mentions(text: str, certain: list[tuple[int, int, int]]) -> list[Mention]:
    """Certain mentions, and open ones: other long numbers, and mailbox names that stand alone."""
    found, names = [], set()
    for start, end, kind in certain:
        value = text[start:end]
        if kind == 0:
            key = value[: value.index("@")].lower()
            names.add(key)
            found.append(Mention(start, end, kind, key, "name"))
        else:
            found.append(Mention(start, end, kind, _NOT_DIGITS.sub("", value)[-10:], _shape(value)))
    covered = sorted((start, end) for start, end, _ in certain)
    candidates = [(m.start(), m.end(), _NOT_DIGITS.sub("", m[0])[-10:], _shape(m[0])) for m in _NUMBER.finditer(text)]
    candidates = [c for c in candidates if len(c[2]) >= 7]
    if names:
        candidates += [(m.start(), m.end(), m[0].lower(), "name") for m in _NAME.finditer(text) if m[0].lower() in names]
    place = reached = 0
    for start, end, key, shape in sorted(candidates):
        while place < len(covered) and covered[place][0] < end:
            reached = max(reached, covered[place][1])
            place += 1
        if start >= reached:
            found.append(Mention(start, end, -1, key, shape))
            reached = end
    return sorted(found)


def _links(nodes: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbouring nodes, and each node with the next one that has its key."""
    last: dict[str, int] = {}
    repeated = []
    for number, node in enumerate(nodes):
        if node.key in last:
            repeated.append((last[node.key], number))
        last[node.key] = number
    return [(n, n + 1) for n in range(len(nodes) - 1)], repeated


def count_mentions(texts: Iterable[str]) -> Counter[tuple[str, str, int, int]]:
    """How often mentions of a shape have a kind, neighbours have two kinds, and repeated mentions have two certain kinds.

    The strict matches give the kinds; all else is ordinary text.
    """
    labels = len(KINDS) + 1
    counts: Counter[tuple[str, str, int, int]] = Counter()
    for text in texts:
        nodes = mentions(text, certain_spans(text))
        kinds = [node.kind % labels for node in nodes]
        counts.update(("shape", node.shape, kind, 0) for node, kind in zip(nodes, kinds, strict=True))
        neighbours, repeated = _links(nodes)
        counts.update(("near", "", kinds[one], kinds[two]) for one, two in neighbours)
        counts.update(("same", "", kinds[one], kinds[two]) for one, two in repeated if min(nodes[one].kind, nodes[two].kind) >= 0)
    return counts


def to_potentials(counts: Mapping[tuple[str, str, int, int], int]) -> Potentials:
    labels = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(labels))
    near, same = np.ones((labels, labels)), np.full((labels, labels), 0.5)
    for (what, shape, one, two), n in counts.items():
        if what == "shape":
            shapes[shape][one] += n
        else:
            (near if what == "near" else same)[one, two] += n

    def association(counts: np.ndarray) -> np.ndarray:
        counts = counts + counts.T
        return np.log(counts * counts.sum() / np.outer(counts.sum(axis=1), counts.sum(axis=0)))

    same += np.eye(labels) * 10
    total = np.ones(labels)
    total[-1] = 20.0
    table = {shape: np.log((total + counted) / (total + counted).sum()) for shape, counted in shapes.items()}
    return Potentials(table, np.log(total / total.sum()), 0.1 * association(near), association(same))


def count_potentials(texts: list[str]) -> Potentials:
    """Count the potentials on texts, with the strict matches as labels and all else as ordinary text."""
    return to_potentials(count_mentions(texts))


def label_mentions(nodes: list[Mention], potentials: Potentials) -> list[int]:
    """Most likely label of every node after loopy message passing; certain nodes keep theirs."""
    labels = len(KINDS) + 1
    own = np.stack([potentials.shapes.get(node.shape, potentials.unseen) for node in nodes])
    for number, node in enumerate(nodes):
        if node.kind >= 0:
            own[number] = -30.0
            own[number, node.kind] = 0.0
    neighbours, repeated = _links(nodes)
    pairs = np.array(neighbours + repeated, int).reshape(-1, 2)
    weights = np.concatenate(
        [np.repeat(m[None], len(e), axis=0) for m, e in ((potentials.neighbours, neighbours), (potentials.repeated, repeated))]
    )
    source, target = np.concatenate((pairs, pairs[:, ::-1])).T
    weights = np.concatenate((weights, weights.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), labels))
    for _ in range(MESSAGE_ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + weights, axis=1)
        messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1).tolist()


def personal_spans(text: str, potentials: Potentials) -> list[dict]:
    """All spans of a text, with ``certain`` telling strict matches from those the random field adds."""
    certain = certain_spans(text)
    spans = [{"kind": KINDS[k], "start": s, "end": e, "certain": True} for s, e, k in certain]
    nodes = mentions(text, certain)
    if any(node.kind < 0 for node in nodes):
        for node, label in zip(nodes, label_mentions(nodes, potentials), strict=True):
            if node.kind < 0 and label < len(KINDS):
                spans.append({"kind": KINDS[label], "start": node.start, "end": node.end, "certain": False})
        spans.sort(key=lambda span: (span["start"], KINDS.index(span["kind"])))
    return spans


def masked_text(text: str, spans: list[dict]) -> str:
    """The text with the kind in angle brackets in place of every span; spans that overlap become one."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], "<", span["kind"], ">"]
        done = max(done, span["end"])
    return "".join((*parts, text[done:]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))


def _find(batches: Iterator[pa.RecordBatch], potentials: Potentials) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [personal_spans(text.as_py() or "", potentials) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])


def _mask(batches: Iterator[pa.RecordBatch], potentials: Potentials, place: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py() for text in batch.column(place))
        masked = [text and masked_text(text, personal_spans(text, potentials)) for text in texts]
        columns = batch.columns
        columns[place] = pa.array(masked, batch.schema.field(place).type)
        yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = count_mentions(text.as_py() for text in batch.column(0))
        columns = [*zip(*counts, strict=True)] if counts else [[]] * 4
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int32())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts.values(), pa.int64())], ["what", "shape", "one", "two", "n"])


def _learn_potentials(documents: DataFrame) -> Potentials:
    """Potentials of all texts. Shapes have few signs, so there are far fewer of them than mentions."""
    texts = documents.select("text").where(F.col("text").rlike("[0-9@]"))
    counted = texts.mapInArrow(_count, "what string, shape string, one int, two int, n long")
    rows = counted.groupBy("what", "shape", "one", "two").agg(F.sum("n").alias("n")).collect()
    return to_potentials({tuple(row)[:4]: row["n"] for row in rows})


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every text.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored. Returns one row per input row: ``doc_id`` and
    ``spans``, an array of ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``certain``, ordered by start
    and kind. Null and empty texts have no spans; an empty table gives no rows. The potentials come from
    all texts.
    """
    rows = documents.select("doc_id", "text")
    find = partial(_find, potentials=_learn_potentials(rows))
    return rows.mapInArrow(find, rows.select("doc_id", F.lit(None).cast(SPANS_TYPE).alias("spans")).schema)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with the kind of personal data in angle brackets in place of every mention.

    Mentions that overlap become one. Null texts stay null.
    """
    mask = partial(_mask, potentials=_learn_potentials(documents), place=documents.columns.index("text"))
    return documents.mapInArrow(mask, documents.schema)


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` of a folder of tables: counts and a checksum of strict matches, and all spans."""
    found = personal_data(read_parquet(spark, table_path(data_dir, "documents")))
    strict = F.filter("spans", lambda span: span["certain"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
