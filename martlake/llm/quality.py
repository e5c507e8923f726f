"""Judge documents line by line with a linear-chain conditional random field.

Every line is described by a few numbers, such as its share of symbols. The field
scores each line as content or boilerplate, and each pair of neighbouring lines by
how well their labels follow each other; Viterbi decoding finds the best labels of
a whole document. A document is kept if enough of its words stand in content lines
and it passes two plain rules on length and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from martlake.llm.common import labelled_sample, map_rows, table, text_bytes

SYMBOLS = b"#*$%&|<>"
UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
SPACES = " \t\n\r\x0b\x0c"
#: The most labelled documents that the field is fitted on; half of them of low quality.
SAMPLE_ROWS = 1200
#: The share of a document's words that must stand in content lines.
LEAST_CONTENT = 0.5


def line_features(text: bytes) -> tuple[list[list[float]], list[int]]:
    """For each line that has a word: its description and its number of words."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        size = len(line)
        last = words[-1][-1:]
        rows.append(
            [
                1.0,
                min(1.0, 5 * (size - len(line.translate(None, SYMBOLS))) / size),
                min(1.0, 2 * (size - len(line.translate(None, UPPER))) / size),
                min(1.0, 5 * line.count(b"!") / size),
                min(1.0, 2 * (size - len(line.translate(None, DIGITS))) / size),
                float(line in seen),
                1 - len(set(words)) / len(words),
                float(last in b".?:;\"'"),
                float(len(words) < 4),
            ]
        )
        sizes.append(len(words))
        seen.add(line)
    return rows, sizes


@dataclass
class LineField:
    """Scores of a line's description for content over boilerplate, and of neighbouring labels (0 boilerplate, 1 content)."""

    weights: np.ndarray
    follows: np.ndarray

    def labels(self, rows: list[list[float]]) -> list[int]:
        """The best labels of a document's lines, by Viterbi decoding."""
        if not rows:
            return []
        (bb, bc), (cb, cc) = self.follows.tolist()
        boilerplate = content = 0.0
        came_from = []
        for i, score in enumerate((np.array(rows) @ self.weights).tolist()):
            if i:
                to_b = content + cb > boilerplate + bb
                to_c = content + cc >= boilerplate + bc
                came_from.append((to_b, to_c))
                boilerplate, content = (
                    content + cb if to_b else boilerplate + bb,
                    content + cc if to_c else boilerplate + bc,
                )
            content += score
        label = int(content >= boilerplate)
        found = [label]
        for step in reversed(came_from):
            label = int(step[label])
            found.append(label)
        return found[::-1]


def fit_field(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 60, ridge: float = 1e-3) -> LineField:
    """Fit the field to labelled lines by gradient ascent; expected counts come from forward and backward sums.

    Documents are handled side by side, longest first, so each step over the lines is one array operation.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    longest, n = int(sizes[0]), len(order)
    active = [int((sizes > t).sum()) for t in range(longest)]
    width = texts[0].shape[1]
    rows = np.concatenate([texts[order[d]][t] for t in range(longest) for d in range(active[t])]).reshape(-1, width)
    truth = np.array([labels[order[d]][t] for t in range(longest) for d in range(active[t])])
    starts = np.concatenate([[0], np.cumsum(active)])
    value, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    seen = np.concatenate([rows.T @ truth, np.zeros(4)])
    for t in range(1, longest):
        before = truth[starts[t - 1] : starts[t - 1] + active[t]]
        seen[width:] += np.bincount(2 * before + truth[starts[t] : starts[t + 1]], minlength=4)
    for step in range(1, steps + 1):
        score = np.zeros((len(rows), 2))
        score[:, 1] = rows @ value[:width]
        follows = value[width:].reshape(2, 2)
        ahead = score.copy()
        for t in range(1, longest):
            last = ahead[starts[t - 1] : starts[t - 1] + active[t]]
            ahead[starts[t] : starts[t + 1]] += np.logaddexp(last[:, :1] + follows[0], last[:, 1:] + follows[1])
        back = np.zeros_like(score)
        expected = np.zeros(width + 4)
        for t in range(longest - 1, 0, -1):
            here = slice(starts[t], starts[t + 1])
            last = slice(starts[t - 1], starts[t - 1] + active[t])
            after = follows[None] + (score[here] + back[here])[:, None, :]
            back[last] = np.logaddexp(after[:, :, 0], after[:, :, 1])
            both = ahead[last][:, :, None] + after
            both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
            expected[width:] += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0).ravel()
        whole = ahead + back
        content = 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -50, 50)))
        expected[:width] = rows.T @ content
        ascent = (seen - expected) / n - ridge * value
        mean, square = 0.9 * mean + 0.1 * ascent, 0.99 * square + 0.01 * ascent**2
        value = value + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(value[:width], value[width:].reshape(2, 2))


def fit_lines(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, rounds: int = 3) -> LineField:
    """Fit the field on at most ``rows`` documents that ``labels`` marks as of good (1) or low (0) quality.

    Lines have no labels of their own. All lines of good documents count as content.
    Those of low documents start as boilerplate; after each round the ones that the
    field takes for content become so, unless it finds no boilerplate at all. Without
    documents of both labels every line is content.
    """

    def start():
        def one(doc_id, text, label):
            found = line_features(text or b"")[0]
            if found:
                yield label, [x for row in found for x in row]

        return one

    sample = map_rows(labelled_sample(docs, labels, "quality", rows), "label long, lines array<double>", start).toArrow()
    good = [bool(x) for x in sample.column("label").to_pylist()]
    width = len(line_features(b"a")[0][0])
    if all(good) or not any(good):
        return LineField(np.eye(width)[0], np.zeros((2, 2)))
    texts = [np.array(x).reshape(-1, width) for x in sample.column("lines").to_pylist()]
    marks = [np.full(len(t), int(g)) for t, g in zip(texts, good)]
    field = fit_field(texts, marks)
    for _ in range(rounds - 1):
        for i, text in enumerate(texts):
            if not good[i]:
                found = np.array(field.labels(text.tolist()))
                marks[i] = found if not found.all() else marks[i]
        field = fit_field(texts, marks)
    return field


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """The number of words in windows that occur more than once in the text."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    windows = len(words) - window + 1
    code = ids[:windows]
    for i in range(1, window):
        if i > 1 and code.size:
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(number) + ids[i : windows + i]
    _, place, count = np.unique(code, return_inverse=True, return_counts=True)
    hit = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[place] > 1)
    hit[starts] += 1
    np.subtract.at(hit, starts + window, 1)
    return int((np.cumsum(hit)[:-1] > 0).sum())


def judge_documents(docs: DataFrame, field: LineField, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Measures and verdict of every document.

    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in repeated three-word windows),
    ``base_failed`` (under 50 words, or over half of them repeated), ``content_share``
    (of the words, in lines decoded as content) and ``kept``. Null and empty texts
    have no words and fail.
    """

    def start():
        def one(doc_id, text):
            text = text or b""
            words = text.split()
            plain = text.decode()
            lines = [line for line in text.split(b"\n") if line.strip()]
            repeated = repeated_words(words)
            failed = len(words) < 50 or 100 * repeated > 50 * len(words)
            rows, sizes = line_features(text)
            content = sum(n for n, label in zip(sizes, field.labels(rows)) if label)
            share = content / len(words) if words else 0.0
            yield (
                doc_id,
                len(words),
                len(plain) - sum(map(plain.count, SPACES)),
                sum(map(plain.count, SYMBOLS.decode())),
                len(lines) - len(set(lines)),
                repeated,
                failed,
                share,
                not failed and share >= least_content,
            )

        return one

    return map_rows(
        text_bytes(docs),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean",
        start,
    )


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a field fitted on labelled ones."""
    docs = table(spark, folder, "documents")
    return judge_documents(docs, fit_lines(docs, table(spark, folder, "labels")))
