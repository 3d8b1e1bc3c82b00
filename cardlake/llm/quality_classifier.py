"""A quality score by attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages and only the bag has a label. A small network encodes every passage, gated
attention weighs the passages against each other, and the weighted sum of their encodings is scored. The
model thus learns which passages decide, and its attention shows them.
"""

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardlake.llm.expressions import per_text, text_slices
from cardlake.llm.frames import with_fields
from cardlake.llm.training import fit_by_averaging, labelled_sample, sigmoid
from cardlake.llm.words import Words, bucket

# A text is cut into equal passages of about this many code points.
PASSAGE_LENGTH = 400

# The kinds of ASCII character. Other ASCII characters are a seventh kind, and all beyond ASCII an eighth.
_KINDS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\n",
    ".,;:?'\"()-",
)
_KIND_OF = np.array(
    [
        next((n for n, kind in enumerate(_KINDS) if chr(code) in kind), 6)
        for code in range(128)
    ]
    + [7]
)

_WORD_BITS, _ENCODING, _ATTENTION = 7, 32, 16
_FEATURES = 8 * 8 + 128 + (1 << _WORD_BITS) + 3
_SHAPES = {
    "encoder": (_FEATURES, _ENCODING),
    "encoder_bias": (_ENCODING,),
    "content": (_ENCODING, _ATTENTION),
    "gate": (_ENCODING, _ATTENTION),
    "attention": (_ATTENTION,),
    "output": (_ENCODING,),
    "output_bias": (1,),
}


@dataclass(frozen=True)
class QualityModel:
    """The weights of all layers in one array."""

    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    passes: int = 3,
    steps: int = 60,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents, by ``(doc_id, label)`` with 1 for good ones.

    Without any labelled document the model scores every text 0.5.
    """
    examples = labelled_sample(docs, labels, max_examples)
    weights = fit_by_averaging(
        examples,
        initial_weights(),
        lambda now, shard: _descend(now, shard, steps),
        passes,
    )
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is good, and the ``attention`` on each of its equal passages.

    Each row is scored on its own and whole, so ids and repeated rows do not matter. A null or empty text is one
    empty passage, and a long one takes about sixty times its size of memory. An empty table gives no rows.
    """

    def score(texts: list[str]) -> list[tuple]:
        features, sizes = passage_features(texts)
        state = attend(model.weights, features, sizes)
        return list(
            zip(
                state.score.tolist(),
                np.split(state.attention.astype(np.float32), np.cumsum(sizes)[:-1]),
            )
        )

    return with_fields(
        docs, per_text(lambda: score, "score double, attention array<float>")
    )


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage, and the number of passages of each text.

    The features are the shares of pairs of character kinds, of characters and of hashed words, then those of
    words that repeat the one before, one in the passage, and with their two successors a run in the text.
    """
    words = Words(texts)
    lengths = np.diff(words.text_start)
    sizes = np.maximum(1, np.rint(lengths / PASSAGE_LENGTH).astype(int))
    cuts = [
        np.arange(size + 1) * length // size for length, size in zip(lengths, sizes)
    ]
    characters = np.concatenate([np.diff(cut) for cut in cuts])
    of_character = np.repeat(np.arange(len(characters)), characters)
    of_word = of_character[words.start]
    hashes = words.hashes()
    n_words = np.maximum(1, np.bincount(of_word, minlength=len(characters)))

    def shares(
        passage: np.ndarray, values: np.ndarray, width: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(passage * width + values, minlength=len(totals) * width)
        return counts.reshape(-1, width) / totals[:, None]

    kinds = _KIND_OF.take(words.codes, mode="clip")
    # Keys that hold the index of the text are equal only within one text.
    in_text = hashes * np.uint64(31) + words.text.astype(np.uint64)
    triples = (in_text[:-2] * np.uint64(1_000_003) + in_text[1:-1]) * np.uint64(
        1_000_003
    ) + in_text[2:]
    repeats = (
        of_word[1:][in_text[1:] == in_text[:-1]],
        of_word[_seen_before(hashes * np.uint64(31) + of_word.astype(np.uint64))],
        of_word[:-2][_seen_before(triples) & (words.text[:-2] == words.text[2:])],
    )
    columns = [
        shares(of_character, 8 * np.roll(kinds, 1) + kinds, 64, characters),
        shares(of_character, words.codes & 127, 128, characters),
        shares(of_word, bucket(hashes, _WORD_BITS), 1 << _WORD_BITS, n_words) / 4,
        *(shares(passages, 0, 1, n_words) for passages in repeats),
    ]
    return np.sqrt(np.hstack(columns, dtype=np.float32)), sizes


def initial_weights() -> np.ndarray:
    weights = np.zeros(sum(map(math.prod, _SHAPES.values())), np.float32)
    layers = _layers(weights)
    random = np.random.default_rng(0)
    for layer in (layers.encoder, layers.content, layers.gate, layers.attention):
        layer[:] = random.normal(0.0, len(layer) ** -0.5, layer.shape)
    return weights


def attend(
    weights: np.ndarray, features: np.ndarray, sizes: np.ndarray
) -> SimpleNamespace:
    """Run the network on bags of ``sizes`` passages, and return what each layer gives."""
    layers = _layers(weights)
    starts = np.cumsum(sizes) - sizes
    encoded = np.tanh(features @ layers.encoder + layers.encoder_bias)
    content = np.tanh(encoded @ layers.content)
    gate = sigmoid(encoded @ layers.gate)
    relevance = (content * gate) @ layers.attention
    raised = np.exp(relevance - np.maximum.reduceat(relevance, starts).repeat(sizes))
    attention = raised / np.add.reduceat(raised, starts).repeat(sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = sigmoid((pooled @ layers.output + layers.output_bias).astype(float))
    return SimpleNamespace(
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        score=score,
    )


def loss_gradient(
    weights: np.ndarray, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """The gradient of the bags' mean cross-entropy."""
    gradient = np.zeros_like(weights)
    state = attend(weights, features, sizes)
    layers, into = _layers(weights), _layers(gradient)
    error = ((state.score - labels) / len(labels)).astype(weights.dtype)
    into.output[:], into.output_bias[:] = error @ state.pooled, error.sum()

    share = error.repeat(sizes) * state.attention
    by_relevance = share * (
        (state.encoded - state.pooled.repeat(sizes, axis=0)) @ layers.output
    )
    into.attention[:] = by_relevance @ (state.content * state.gate)
    by_product = np.outer(by_relevance, layers.attention) * state.gate
    by_content = by_product * (1 - state.content**2)
    by_gate = by_product * state.content * (1 - state.gate)
    into.content[:], into.gate[:] = (
        state.encoded.T @ by_content,
        state.encoded.T @ by_gate,
    )

    by_encoded = (
        np.outer(share, layers.output)
        + by_content @ layers.content.T
        + by_gate @ layers.gate.T
    )
    by_encoded *= 1 - state.encoded**2
    into.encoder[:], into.encoder_bias[:] = features.T @ by_encoded, by_encoded.sum(
        axis=0
    )
    return gradient


def _layers(weights: np.ndarray) -> SimpleNamespace:
    """A view of ``weights`` for each layer."""
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in _SHAPES.values()])[:-1]
    )
    return SimpleNamespace(
        **{
            name: part.reshape(shape)
            for (name, shape), part in zip(_SHAPES.items(), parts)
        }
    )


def _seen_before(keys: np.ndarray) -> np.ndarray:
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return seen


def _descend(
    weights: np.ndarray,
    shard: pa.Table,
    steps: int,
    rate: float = 0.02,
    decay: float = 1e-4,
) -> np.ndarray:
    """The change that Adam with weight decay makes on one shard."""
    features, sizes = map(
        np.concatenate, zip(*map(passage_features, text_slices(shard["text"])))
    )
    labels = shard["label"].to_numpy()
    own = weights.copy()
    mean = np.zeros_like(own)
    square = np.zeros_like(own)
    for step in range(1, steps + 1):
        gradient = loss_gradient(own, features, sizes, labels) + decay * own
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        own -= (
            rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        )
    return own - weights
