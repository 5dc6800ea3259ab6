"""Per-document text quality classifier based on language-agnostic surface features."""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np

MAX_LOG_ODDS = 12.0
KNOT_QUANTILES = (0.05, 0.5, 0.95)

# Byte classes whose relative frequencies are used as features. Bytes >= 128 belong to non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-/@_",
    b"#$%&*+<=>[\\]^`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    dtype=np.float64,
)


def extract_text_features(text: bytes | None) -> np.ndarray | None:
    """Return character class, word length and repetition features for a full UTF-8 text, or None if it has no words."""
    words = (text or b"").split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_frequencies = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    return np.array(
        [
            *np.sqrt(class_frequencies),
            math.log(len(words)),
            math.log(word_lengths.sum() / len(words)),
            np.count_nonzero(word_lengths == 1) / len(words),
            np.count_nonzero(word_lengths <= 3) / len(words),
            math.log1p(len(word_counts)) / math.log1p(len(words)),
            (max(word_counts.values()) - 1) / len(words),
            len(set(lines)) / len(lines),
            sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
            min(1.0, len(zlib.compress(text, 1)) / len(text)),
        ]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression with a linear spline per feature, constant outside the range seen in training."""

    knots: np.ndarray | None = None
    weights: np.ndarray | None = None
    intercept: float = MAX_LOG_ODDS
    base_log_odds: float = 0.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 3.0
    ) -> "TextClassifier":
        """Fit by Newton's method with a ridge penalty. If either class has no examples, the model accepts all texts."""
        if not len(labels) or labels.min() == labels.max():
            return cls()
        knots = np.quantile(features, (0, *KNOT_QUANTILES, 1), axis=0)
        basis = _linear_spline_basis(features, knots)
        mean = basis.mean(axis=0)
        scale = np.tile(np.maximum(features.std(axis=0), 1e-6), len(knots) - 1)
        design = np.column_stack([(basis - mean) / scale, np.ones(len(labels))])
        ridge = np.append(np.full(basis.shape[1], penalty), 1e-3)
        weights = np.zeros(design.shape[1])
        for _ in range(50):
            probabilities = 0.5 + 0.5 * np.tanh(design @ weights / 2)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + np.diag(ridge)
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - ridge * weights
            )
            weights += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        slopes = weights[:-1] / scale
        return cls(
            knots,
            slopes,
            float(weights[-1] - mean @ slopes),
            math.log(labels.mean() / (1 - labels.mean())),
        )

    def log_odds(self, features: np.ndarray) -> float:
        """Return the log-odds that a text is high quality, assuming it comes from the training distribution."""
        if self.weights is None:
            return self.intercept
        log_odds = (
            float(_linear_spline_basis(features[None], self.knots)[0] @ self.weights)
            + self.intercept
        )
        return max(-MAX_LOG_ODDS, min(MAX_LOG_ODDS, log_odds))


def _linear_spline_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(features[:, None], knots[:-1]), knots[-1]).reshape(
        len(features), -1
    )
