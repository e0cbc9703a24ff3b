"""A small neural network that predicts a token from its left and right context.

The context embeddings pass through one tanh layer (after Bengio et al., 2003). The softmax is
factored into a frequency class and the token within that class (Mikolov et al., 2011), which
gives exact probabilities while computing only a few dozen outputs per token.

Activations have one column per token, so sums over outputs operate on whole rows.
"""

from dataclasses import dataclass

import numpy as np

from cabinreel.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class NetworkConfig:
    """The number of context tokens on each side (`reach`) and the layer sizes."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    classes: int = 24


class WindowNetwork:
    """A context-window model, initialized to predict the unigram frequencies in `counts`.

    `state` holds all training state: the weights in one row, and Adagrad's accumulated squared
    gradients in the other.
    """

    def __init__(
        self, counts: np.ndarray, config: NetworkConfig, state: np.ndarray | None = None
    ):
        self._reach = config.reach
        self._padding = len(counts)
        self._steps = np.array(
            [step for step in range(-config.reach, config.reach + 1) if step]
        )
        by_frequency = np.argsort(-counts, kind="stable")
        self._rank_of = np.argsort(by_frequency)
        counts = counts[by_frequency]
        mass = np.sqrt(counts + 1.0)
        bins = np.floor((np.cumsum(mass) - mass) / mass.sum() * config.classes)
        _, class_starts, class_ids = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_of = class_ids.astype(np.int16)
        self._class_edges = [*class_starts, len(counts)]
        self._shapes = [
            (len(counts) + 1, config.embedding),
            (config.hidden, len(self._steps) * config.embedding),
            (len(class_starts), config.hidden + 1),
            (len(counts), config.hidden + 1),
        ]
        self._cuts = lengths_to_offsets(
            [rows * columns for rows, columns in self._shapes]
        )
        self.state = self._untrained(counts) if state is None else state.copy()

    def lay_out(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad texts of the given `lengths` and return the padded sequence and token positions."""
        gaps_before = np.repeat(np.arange(len(lengths)) + 1, lengths)
        positions = np.arange(len(tokens)) + self._reach * gaps_before
        padded = np.full(len(tokens) + self._reach * (len(lengths) + 1), self._padding)
        padded[positions] = self._rank_of[tokens]
        return padded, positions

    def log_probabilities(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given only its context."""
        return self._run(padded, positions, None)

    def learn(
        self, padded: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adagrad update for the tokens at `positions`."""
        gradient = self.gradient(padded, positions)
        weights, squared_grad_sums = self.state
        squared_grad_sums += gradient * gradient
        weights -= learning_rate * gradient / np.sqrt(squared_grad_sums)

    def gradient(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood."""
        gradient = np.zeros_like(self.state[0])
        self._run(padded, positions, self._layers(gradient))
        return gradient

    def _run(
        self, padded: np.ndarray, positions: np.ndarray, grads: list | None
    ) -> np.ndarray:
        """Run the forward pass and, if `grads` is given, backpropagate into it in place."""
        embedding, w_hidden, w_class, w_token = self._layers(self.state[0])
        order = np.argsort(self._class_of[padded[positions]], kind="stable")
        targets = padded[positions[order]]
        context = padded[self._steps[:, None] + positions[order]]
        inputs = embedding.take(context.T, axis=0).reshape(len(positions), -1)
        hidden = np.ones((len(w_hidden) + 1, len(positions)), w_hidden.dtype)
        np.tanh(w_hidden @ inputs.T, out=hidden[:-1])

        classes = self._class_of[targets]
        log_probs, d_logits = _softmax(w_class @ hidden, classes, grads is not None)
        if grads:
            grads[2][:] = d_logits @ hidden.T
            d_hidden = w_class.T @ d_logits
        edges = classes.searchsorted(np.arange(len(self._class_edges)))
        for start, end, low, high in zip(
            edges, edges[1:], self._class_edges, self._class_edges[1:]
        ):
            if start < end and high - low > 1:
                w, h = w_token[low:high], hidden[:, start:end]
                token_logp, d_logits = _softmax(
                    w @ h, targets[start:end] - low, grads is not None
                )
                log_probs[start:end] += token_logp
                if grads:
                    grads[3][low:high] = d_logits @ h.T
                    d_hidden[:, start:end] += w.T @ d_logits
        if grads:
            d_hidden = d_hidden[:-1] * (1 - hidden[:-1] ** 2)
            grads[1][:] = d_hidden @ inputs
            d_inputs = (w_hidden.T @ d_hidden).reshape(
                len(self._steps), -1, len(positions)
            )
            for dim, column in enumerate(grads[0].T):
                column[:] = np.bincount(
                    context.ravel(), d_inputs[:, dim].ravel(), len(column)
                )
        unsorted = np.empty_like(log_probs)
        unsorted[order] = log_probs
        return unsorted

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the four layers. The last column of an output layer is its bias."""
        parts = np.split(weights, self._cuts[1:-1])
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _untrained(self, counts: np.ndarray) -> np.ndarray:
        state = np.stack([np.zeros(self._cuts[-1]), np.ones(self._cuts[-1])]).astype(
            np.float32
        )
        embedding, w_hidden, w_class, w_token = self._layers(state[0])
        rng = np.random.default_rng(0)
        embedding[:] = rng.normal(0, 0.1, embedding.shape)
        w_hidden[:] = rng.normal(0, w_hidden.shape[1] ** -0.5, w_hidden.shape)
        w_class[:, -1] = np.log(np.bincount(self._class_of, counts + 1.0))
        w_token[:, -1] = np.log(counts + 1.0)
        return state


def _softmax(logits: np.ndarray, targets: np.ndarray, with_gradient: bool) -> tuple:
    """Return each column's target log probability and, optionally, the cross-entropy gradient."""
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    scores = np.exp(logits, out=logits)
    totals = scores.sum(axis=0)
    if with_gradient:
        scores *= 1 / totals
        scores[target_indices] -= 1
    return target_logits - np.log(totals), scores if with_gradient else None
