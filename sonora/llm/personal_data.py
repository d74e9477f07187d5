"""Personal data in texts: strict patterns, and a trained tagger for the rest.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms. A linear-chain conditional random field over word shapes
adds forms that the patterns miss, such as phone numbers without a country
code. Only words with a digit or an @, and loose phone punctuation, can be
part of personal data, so texts are searched in runs of such words; no match
reaches beyond its run.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField

from sonora.llm.crf import ChainModel, fit_chain_model, word_features
from sonora.llm.words import map_texts, split_words

KINDS = ("email", "ip", "card", "phone")
#: Searched from left to right. An address is found from its @, and a number
#: only from its first digit, so that very long words take linear time.
PATTERNS = {
    "email": re.compile(rb"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(rb"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(rb"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
LABELS = ("none", *(f"{part} {kind}" for kind in KINDS for part in ("first", "more")))

_ADDRESS = re.compile(rb"[^\s@]+@[^\s@]+\.[^\s@]+")
_DIGITS = re.compile(rb"[0-9]")
_MARKS = np.isin(np.arange(256), list(b"0123456789@"))
_LOOSE = np.isin(np.arange(256), list(b"().+-"))


def matches(kind: str, run: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a kind that do not overlap, as ranges of ``run``."""
    last = 0
    for m in PATTERNS[kind].finditer(run):
        start = m.start()
        if kind == "email":
            start = last + len(run[last:start].rstrip(_LOCAL_PART))
            if start == m.start():
                continue
        last = m.end()
        yield start, last


def valid(kind: str, found: bytes) -> bool:
    """The number checks that a match has to pass."""
    digits = [d - 48 for d in found if 48 <= d <= 57]
    if kind == "ip":
        parts = found.split(b".")
        return len(parts) == 4 and all(p.isdigit() and len(p.lstrip(b"0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return _ADDRESS.fullmatch(found) is not None


def _luhn_number(rng: random.Random) -> str:
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + c for c in "0123456789" if valid("card", (body + c).encode()))


def labelled_examples(seed: int = 42) -> list[tuple[str, str, str, str]]:
    """The training table: text before, personal data, its kind, text after.

    Rows are made from forms with random digits, and hold invented numbers
    only. Rows without a kind show numbers that are no personal data.
    """
    rng = random.Random(seed)
    forms = {
        "phone": ["(###) ###-####", "###-###-####", "###.###.####", "0### ### ####", "0### #######", "+# (###) ###-####", "+## ### #######", "### ### ####"],
        "card": ["card"],
        "email": ["name##@mail#.example.com", "firstname.lastname@example.org", "näme@example.com", "x_y#@host.example.net"],
        "ip": ["###.##.###.#", "##.###.#.###", "10.#.##.1"],
        "": ["19##", "20##", "#.##", "##.#%", "$#,###", "##:##", "20##-0#-1#", "v#.#.#", "##-##", "# ### ###", "## ## ## ##", "#######", "############", "978-#-##-######-#", "a#b##c##d#e#f##", "(##)", "##.##.20##", "##th", "#/##", "####-####", "@name", "#", "### ###"],
    }
    around = [("call", "today"), ("phone:", ""), ("the", "of"), ("in", "and"), ("", "is"), ("Contact", "or"), ("number", "for"), ("to", "."), ("about", "people"), ("", "")]
    rows = []
    for kind, shapes in forms.items():
        for shape in shapes:
            for before, after in around * (3 if kind == "card" else 1):
                text = re.sub("#", lambda _: rng.choice("123456789"), shape)
                if kind == "card":
                    number = _luhn_number(rng)
                    text = rng.choice(["", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))
                if kind == "ip":
                    text = ".".join(str(int(p) % 256) for p in text.split("."))
                rows.append((before, text, kind, after))
    return rows


@lru_cache(maxsize=1)
def trained_tagger() -> ChainModel:
    sentences = []
    for before, text, kind, after in labelled_examples():
        parts = text.encode().split()
        labels = [f"{'more' if i else 'first'} {kind}" if kind else "none" for i in range(len(parts))]
        sentences.append([*((w, "none") for w in before.encode().split()), *zip(parts, labels), *((w, "none") for w in after.encode().split())])
    return fit_chain_model(sentences, LABELS)


def _runs(words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each run of words that can be personal data."""
    if not len(words.start):
        return words.start, words.end
    marks, loose = (np.concatenate([[0], np.cumsum(t[words.data])]) for t in (_MARKS, _LOOSE))
    within = lambda sums: sums[words.end] - sums[words.start]
    may = (within(marks) > 0) | (within(loose) == words.end - words.start)
    joined = may[1:] & may[:-1] & (words.text[1:] == words.text[:-1])
    first = np.flatnonzero(may & ~np.append(False, joined))
    last = np.flatnonzero(may & ~np.append(joined, False))
    return first, last


def find_spans(texts: list[bytes], model: ChainModel | None) -> tuple[list[list], list[list]]:
    """Spans of each text as (start, place in KINDS, end) in bytes, in order:
    those of the patterns, and those that the model adds beside them."""
    words = split_words(texts)
    base: list[list] = [[] for _ in texts]
    added: list[list] = [[] for _ in texts]
    chains, where = [], []
    for first, last in zip(*(a.tolist() for a in _runs(words))):
        text = int(words.text[first])
        shift = int(words.offsets[text])
        start = int(words.start[first]) - shift
        run = texts[text][start : int(words.end[last]) - shift]
        if not _DIGITS.search(run) and b"@" not in run:
            continue
        for place, kind in enumerate(KINDS):
            if kind == "email" and b"@" not in run or kind == "phone" and b"+" not in run:
                continue
            for a, b in matches(kind, run):
                if valid(kind, run[a:b]):
                    base[text].append((start + a, place, start + b))
        if model is not None:
            at = [(int(a) - shift, int(b) - shift) for a, b in zip(words.start[first : last + 1], words.end[first : last + 1])]
            near = [first - 1 if first and words.text[first - 1] == text else None, last + 1 if last + 1 < len(words.text) and words.text[last + 1] == text else None]
            edge = [b"" if i is None else texts[text][int(words.start[i]) - shift : int(words.end[i]) - shift] for i in near]
            row = [edge[0], *(texts[text][a:b] for a, b in at), edge[1]]
            chains.append(np.array([model.scores(word_features(*row[i : i + 3])) for i in range(len(at))]))
            where.append((text, at))
    for labels, (text, at) in zip(model.decode(chains) if chains else [], where):
        i = 0
        while i < len(labels):
            kind, i0 = (int(labels[i]) - 1) // 2, i
            i += 1
            if labels[i0] == 0:
                continue
            while i < len(labels) and labels[i] == 2 * kind + 2:
                i += 1
            start, end = at[i0][0], at[i - 1][1]
            found = texts[text][start:end]
            kept = found.lstrip(b".,;:!?\"'<[{").rstrip(b".,;:!?\"'>]}")
            start += found.find(kept)
            if valid(KINDS[kind], kept) and not any(a < start + len(kept) and start < b for a, _, b in base[text]):
                added[text].append((start, kind, start + len(kept)))
    return [sorted(s) for s in base], [sorted(s) for s in added]


def _masked(text: bytes, spans: list) -> bytes:
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], b"<%s>" % KINDS[kind].upper().encode()]
        at = max(at, end)
    return b"".join([*out, text[at:]])


def _in_characters(text: bytes, spans: list) -> list:
    """Spans with offsets in code points."""
    if text.isascii() or not spans:
        return spans
    starts = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(int(starts[a]), kind, int(starts[b])) for a, kind, b in spans]


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, mask: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs``), counts of the patterns' spans
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_spans`` and
    ``spans`` of every document.

    Spans read ``kind:start:end`` in code points, ordered by start and kind
    and joined by commas; ``spans`` holds the model's as well. With ``mask``
    there is also ``masked``, the text with each span replaced by its kind.
    Null and empty texts have no spans.
    """
    model = trained_tagger()

    def compute(texts: list[bytes]) -> dict:
        base, added = find_spans(texts, model)
        every = [sorted(b + a) for b, a in zip(base, added)]
        listed = lambda groups: [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in _in_characters(t, s)) for t, s in zip(texts, groups)]
        out = {f"n_{kind}": np.array([sum(s[1] == i for s in b) for b in base], np.int64) for i, kind in enumerate(KINDS)}
        out |= {"base_spans": pa.array(listed(base), pa.string()), "spans": pa.array(listed(every), pa.string())}
        if mask:
            out["masked"] = pa.array([_masked(t, s) for t, s in zip(texts, every)], pa.binary()).cast(pa.string())
        return out

    fields = [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    fields += [StructField(c, StringType()) for c in ("base_spans", "spans", *["masked"] * mask)]
    return map_texts(docs, compute, fields, text_col, keep)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and
    ``n_chars``, where it exists, by the new length. Null texts stay null."""
    found = find_personal_data(docs, mask=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("masked"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of the patterns' spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs.select("doc_id", "text"), keep=["doc_id"])
    digest = F.sha2(F.col("base_spans").cast("binary"), 256)
    return found.select("row.doc_id", *[f"n_{kind}" for kind in KINDS], digest.alias("base_sha256"), "spans")
