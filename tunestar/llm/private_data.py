"""Personal data in texts: fixed patterns, extended by a skip-chain CRF.

Patterns find well-formed email addresses, IPv4 addresses, card numbers and
international phone numbers.  People also repeat such data in other forms: a
phone number without its country code, a card number with dots.  A conditional
random field labels every token that holds a digit or an ``@``.  Its potentials
join neighbouring tokens and, through one shared node for each repeated number or
word, all its occurrences in a document, so what one occurrence shows carries
over to the others.  Loopy message passing settles the labels of each document.

The field also marks secrets: keys and tokens assigned to a name, and their
repetitions without that name.

The field learns from a bounded sample of the corpus.  Its labels are the pattern
matches, and restated numbers that are added to the sampled texts: some repeat a
match of the same text and are personal data, some repeat nothing and are not.
Pattern matches always stay; the field only adds spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "secret")
SECRET = len(KINDS)
OTHER = len(LABELS)  # the label of tokens that are no personal data
TRAINING_DOCS = 4000
TRAINING_CHARS = 5000  # of a longer text, the sample takes a passage of this length
SETTLED = 0.001  # message passing ends when no message changes by more
MOST_ROUNDS = 500  # and at the latest after so many rounds, should messages swing for ever
CERTAIN = 0.95  # least probability of an added label
CLAMP = 12.0  # log weight of a pattern match

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_CORE = re.compile(r"[+(]?[^\W_](?:.*[^\W_])?", re.DOTALL)  # a token without the punctuation around it
_SECRET = re.compile(r"(?i)(?:token|key|secret|password|passwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?=[a-z_-]{0,99}[0-9])([a-z0-9_-]{16,}+)")
_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the digits before it."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The well-formed matches, by kind and then position; ends are exclusive."""
    spans: list[Span] = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            at = m.start()
            begin = at
            while begin > last and (text[begin - 1].isascii() and text[begin - 1].isalnum() or text[begin - 1] in "._%+-"):
                begin -= 1
            if begin < at:
                spans.append((0, begin, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


def written(spans: list[Span]) -> str:
    """The spans as kind:start:end, joined by commas, by kind and then position."""
    return ",".join(f"{LABELS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


# --- the field -------------------------------------------------------------


def _features(token: str, digits: str) -> list[float]:
    n, letters = len(digits), sum(c.isalpha() for c in token)
    return [
        1.0, "@" in token, token.count(".") == 3, "." in token, "-" in token, "(" in token, token[:1] == "+",
        "=" in token or '"' in token, letters > 0, letters > n, n == 0, 1 <= n <= 2, n == 3, n == 4, 5 <= n <= 8,
        9 <= n <= 12, 13 <= n <= 19, n > 19, len(token) > 24, n > 0 and letters == 0,
        13 <= n <= 19 and not passes_luhn(digits), 0.0,
    ]


N_FEATURES = len(_features("1", "1"))
_SHARED = [0.0] * (N_FEATURES - 1) + [1.0]  # the features of a shared node


class Graph:
    """Candidate tokens of many documents, with their edges and the labels that patterns give.

    ``told`` holds further labelled spans of each text, for training.  Shared
    nodes follow the tokens; ``skip`` joins each repeated token to its shared node.
    """

    def __init__(self, texts: list[str | None], told: list[list[Span]] | None = None):
        self.tokens: list[tuple[int, int, int]] = []  # document, start, end
        features, labels, chain = [], [], []
        alike: dict[tuple[int, str], list[int]] = {}
        self.base: list[list[Span]] = []
        for d, text in enumerate(texts):
            spans = pattern_spans(text) if text else []
            self.base.append(spans)
            if not text:
                continue
            secrets = [(SECRET, *m.span(1)) for m in _SECRET.finditer(text)]
            by_start = sorted(spans + secrets + (told[d] if told else []), key=lambda s: s[1])
            at, last_end = 0, -2
            for m in _TOKEN.finditer(text):
                start, end = m.span()
                token = m[0]
                digits = _DIGITS.sub("", token)
                node = len(self.tokens)
                self.tokens.append((d, start, end))
                features.append(_features(token, digits))
                while at < len(by_start) and by_start[at][2] <= start:
                    at += 1
                inside = at < len(by_start) and by_start[at][1] < end
                labels.append(by_start[at][0] if inside else OTHER)
                if last_end + 1 == start:
                    chain.append((node - 1, node))
                last_end = end
                if inside and by_start[at][0] in (2, 3):  # all parts of a number stand for the whole
                    digits = _DIGITS.sub("", text[by_start[at][1] : by_start[at][2]])
                core = _CORE.search(token)
                number = digits[-7:] if len(digits) >= 7 and "@" not in token else ""
                piece = core[0].lower() if core and (not number or inside) else ""
                for same in {number, piece}:
                    if len(same) >= 4:
                        alike.setdefault((d, same), []).append(node)
        skip, doubtful = [], []
        for nodes in alike.values():
            if len(nodes) > 1:
                skip += [(len(labels), node) for node in nodes]
                labels.append(min(labels[node] for node in nodes))
                if labels[-1] != OTHER:
                    doubtful += [node for node in nodes if labels[node] == OTHER]
                features.append(_SHARED)
        self.features = np.array(features, dtype=np.float64).reshape(-1, N_FEATURES)
        self.labels = np.array(labels, dtype=np.int64)
        self.doubtful = np.array(doubtful, dtype=np.int64)  # tokens without a label that repeat one with a label
        self.chain = np.array(chain, dtype=np.int64).reshape(-1, 2)
        self.skip = np.array(skip, dtype=np.int64).reshape(-1, 2)


def restated(text: str, rng: np.random.Generator) -> tuple[str, list[Span]]:
    """``text`` with its phone and card numbers repeated in other forms, and the spans of these.

    As many other numbers of the same forms follow, twice each and without a span.
    """
    told: list[Span] = []
    for kind, start, end in pattern_spans(text):
        digits = _DIGITS.sub("", text[start:end])
        if kind not in (2, 3):
            continue
        for repeats in rng.permutation([True, False]):
            shown = digits if repeats else "".join(map(str, rng.integers(0, 10, len(digits))))
            if kind == 2:
                form = rng.choice(["{}.{}.{}.{}", "{}/{}/{}/{}"]).format(shown[:4], shown[4:8], shown[8:12], shown[12:])
            else:
                form = rng.choice(["{}-{}-{}", "({}) {}-{}", "{}.{}.{}"]).format(shown[-10:-7], shown[-7:-4], shown[-4:])
            text += " and "
            if repeats:
                told.append((kind, len(text), len(text) + len(form)))
                text += form
            else:
                text += f"{form} and {form}"
    return text, told


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(graph: Graph, steps: int = 1000, rate: float = 0.5) -> dict[str, np.ndarray]:
    """Weights of the field by maximum pseudo-likelihood: each token's label given its neighbours' labels.

    Nothing is learned from the missing label of a token that repeats a labelled one.
    """
    k, y = OTHER + 1, graph.labels
    model = {"token": np.zeros((N_FEATURES, k)), "chain": np.zeros((k, k)), "skip": np.zeros((k, k))}
    if not len(y):
        model["token"][0, OTHER] = CLAMP  # nothing to learn from: no label but OTHER
        return model
    target = np.eye(k)[y]
    for _ in range(steps):
        score = graph.features @ model["token"]
        for name, edges in (("chain", graph.chain), ("skip", graph.skip)):
            np.add.at(score, edges[:, 1], model[name][y[edges[:, 0]]])
            np.add.at(score, edges[:, 0], model[name].T[y[edges[:, 1]]])
        miss = target - _softmax(score)
        miss[graph.doubtful] = 0
        model["token"] += rate * (graph.features.T @ miss / len(y) - 1e-4 * model["token"])
        for name, edges in (("chain", graph.chain), ("skip", graph.skip)):
            if len(edges):
                step = np.zeros((k, k))
                np.add.at(step, y[edges[:, 0]], miss[edges[:, 1]])
                np.add.at(step.T, y[edges[:, 1]], miss[edges[:, 0]])
                model[name] += rate * (step / len(edges) - 1e-4 * model[name])
    return model


def label_probabilities(graph: Graph, model: dict[str, np.ndarray]) -> np.ndarray:
    """Each token's label probabilities after loopy message passing; pattern matches are held to their label."""
    own = graph.features @ model["token"]
    matched = np.flatnonzero(graph.labels[: len(graph.tokens)] != OTHER)
    own[matched, graph.labels[matched]] += CLAMP
    edges = np.concatenate([graph.chain, graph.skip])
    if not len(edges):
        return _softmax(own)
    weights = np.concatenate(
        [np.broadcast_to(model[name], (len(e), *model[name].shape)) for name, e in (("chain", graph.chain), ("skip", graph.skip))]
    )
    source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(MOST_ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        outgoing = belief[source] - messages[back]
        raw = outgoing[:, :, None] + weights
        top = raw.max(axis=1)
        new = top + np.log(np.exp(raw - top[:, None, :]).sum(axis=1))
        change = 0.5 * (new - new.max(axis=1, keepdims=True) - messages)
        messages += change
        if np.abs(change).max() < SETTLED:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return _softmax(belief)


def added_spans(graph: Graph, model: dict[str, np.ndarray], texts: list[str | None]) -> list[list[Span]]:
    """Per document, the spans that only the field finds; neighbouring tokens of one kind are one span."""
    found: list[list[Span]] = [[] for _ in graph.base]
    if not graph.tokens:
        return found
    p = label_probabilities(graph, model)[: len(graph.tokens)]
    labels = graph.labels[: len(p)]
    best = p.argmax(axis=1)
    last = (-1, -1, -1)  # document, kind and end of the token before
    for node in np.flatnonzero((best != OTHER) & ((labels == OTHER) | (labels == SECRET)) & (p.max(axis=1) >= CERTAIN)):
        (d, start, end), kind = graph.tokens[node], int(best[node])
        core = _CORE.search(texts[d], start, end)
        if core is None:
            continue
        if last == (d, kind, start - 1):
            found[d][-1] = (kind, found[d][-1][1], core.end())
        else:
            found[d].append((kind, *core.span()))
        last = (d, kind, end)
    return found


# --- over the corpus ---------------------------------------------------------


def training_sample(docs: DataFrame, size: int = TRAINING_DOCS) -> list[str]:
    """About ``size`` texts with digits or ``@``, drawn by a hash; of long texts a passage, drawn likewise."""
    usable = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("doc_id", "text").alias("drawn"))
    first = F.pmod("drawn", F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1))).cast("int") + 1
    chosen = (
        usable.where(F.pmod("drawn", F.lit(max(1, usable.count()))) < size)
        .select("drawn", F.col("text").substr(first, F.lit(TRAINING_CHARS)).alias("text"))
        .groupBy("drawn")
        .agg(F.min("text").alias("text"))
    )
    return [row.text for row in chosen.orderBy("drawn").collect()]


def learn(texts: list[str]) -> dict[str, np.ndarray]:
    """The field's weights from sampled texts."""
    rng = np.random.default_rng(0)
    shown = [restated(text, rng) for text in texts]
    return train(Graph([text for text, _ in shown], [told for _, told in shown]))


def find_private_data(docs: DataFrame, sample_size: int = TRAINING_DOCS) -> DataFrame:
    """Per row of ``docs``: counts and digest of the pattern matches, and all spans with their number.

    Positions count characters; ends are exclusive.  Null and empty texts have
    no spans.  Columns other than doc_id and text are ignored.
    """
    model = learn(training_sample(docs, sample_size))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = part["text"].to_pylist()
                graph = Graph(texts)
                base = [written(s) for s in graph.base]
                counts = [[sum(s[0] == kind for s in spans) for spans in graph.base] for kind in range(len(KINDS))]
                spans = [a + b for a, b in zip(graph.base, added_spans(graph, model, texts), strict=True)]
                digests = [hashlib.sha256(text.encode()).hexdigest() for text in base]
                yield pa.record_batch(
                    [part["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(digests)]
                    + [pa.array([written(s) for s in spans]), pa.array([len(s) for s in spans], pa.int64())],
                    names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_spans"],
                )

    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, {columns}, base_sha256 string, spans string, n_spans long")


def private_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the corpus holds personal data, document by document."""
    return find_private_data(documents(spark, source_dir))
