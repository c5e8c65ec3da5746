"""A NumPy bidirectional GRU with attention pooling, including backpropagation.

Arrays have shape (step, feature, window), so every operation is vectorized over the windows.
"""

import numpy as np

from wardledger.llm.training import Weights

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize each direction's update, reset and candidate gates, plus attention and output."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.3 * units**-0.5, (2, 3 * units, units)),
        "bias": np.zeros((2, 3 * units, 1)),
        "output": rng.normal(0, units**-0.5, 2 * units),
        "output_bias": np.zeros(1),
    }
    # Start the attention query at the output weights, so it favours steps that raise the logit.
    weights["attention"] = weights["output"]
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass that computes `logits`. `mask` has shape (step, window) and is false for padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights, self._inputs = weights, inputs
        self._present = mask.astype(inputs.dtype)
        num_steps, _, num_windows = inputs.shape
        self._units = units = weights["recurrent"].shape[2]
        self._states = np.empty((num_steps, 2, units, num_windows), inputs.dtype)
        self._traces = [self._run(direction) for direction in range(2)]

        states = self._states.reshape(num_steps, 2 * units, num_windows)
        scores = np.where(mask, weights["attention"] @ states, -1e4)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._evidence = weights["output"] @ states
        self._pooled = (self._attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def _run(self, direction: int) -> list[tuple]:
        """Compute one direction's hidden states and return the activations for backpropagation.

        Padding zeroes the update gate, so padded steps leave the state unchanged.
        """
        w_input, w_recurrent, bias = (
            self._weights[n][direction] for n in ("input", "recurrent", "bias")
        )
        state = np.zeros_like(self._states[0, 0])
        trace = []
        units = self._units
        for step in range(len(self._inputs))[_DIRECTIONS[direction]]:
            gates = w_input @ self._inputs[step]
            hidden_proj = w_recurrent @ state
            gates += bias
            sigmoid_gates = gates[: 2 * units]
            candidate = gates[2 * units :]
            sigmoid_gates += hidden_proj[: 2 * units]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            update = sigmoid_gates[:units]
            reset = sigmoid_gates[units:]
            update *= self._present[step]
            candidate += reset * hidden_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            trace.append(
                (step, state, update, reset, candidate, hidden_proj[2 * units :])
            )
            state = np.add(
                state, update * (candidate - state), out=self._states[step, direction]
            )
        return trace

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights, (num_steps, _, num_windows) = self._weights, self._inputs.shape
        states = self._states.reshape(num_steps, -1, num_windows)
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._evidence - self._pooled)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_scores[:, None]
        d_states = d_states.reshape(self._states.shape)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        }
        d_inputs = np.zeros_like(self._inputs)
        for direction, trace in enumerate(self._traces):
            d_state = 0
            for step, prev_state, update, reset, candidate, hidden_proj in reversed(
                trace
            ):
                d_state = d_state + d_states[step, direction]
                d_candidate = d_state * update * (1 - candidate**2)
                d_update = (
                    d_state * (candidate - prev_state) * 2 * update * (1 - update)
                )
                d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
                d_gates = np.concatenate([d_update, d_reset, d_candidate])
                d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
                grads["input"][direction] += d_gates @ self._inputs[step].T
                grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
                grads["bias"][direction] += d_gates.sum(axis=1, keepdims=True)
                d_inputs[step] += weights["input"][direction].T @ d_gates
                d_state = (
                    d_state * (1 - update)
                    + weights["recurrent"][direction].T @ d_hidden_proj
                )
        grads["output"] = np.einsum("sfw,sw->f", states, d_step_logits)
        grads["attention"] = np.einsum("sfw,sw->f", states, d_scores)
        grads["output_bias"] = d_logits.sum(keepdims=True)
        return grads, d_inputs
