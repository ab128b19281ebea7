"""A gated recurrent language model over words, in numpy.

The output softmax is factored into classes, each with a second softmax over its
members. Frequent words stand in classes by frequency. The members of the last classes
are word endings, which all other words share; a word's share of its ending's corpus
count is its probability. What is read often, the first words and the endings, stands in
small classes, so most tokens pay for few members. Texts run through in parallel lanes; a
lane carries its state from window to window and drops it only where a new text begins.
"""

from __future__ import annotations

import heapq

import numpy as np

FREQUENT, ENDING_CLASSES, STATE = 2048, 96, 32
# Members of each class: 2,048 frequent words, then 96 endings.
SIZES = np.array([16] * 4 + [64] * 7 + [128] * 12 + [32] * 3)
CLASSES = len(SIZES)
STARTS = np.cumsum(SIZES) - SIZES
CLASS_OF = np.repeat(np.arange(CLASSES, dtype=np.uint8), SIZES)

Net = dict[str, np.ndarray]


def new_net(words: np.ndarray, endings: np.ndarray, seed: int = 0) -> Net:
    """A net that starts as the unigram model of the counts of the frequent ``words``
    and of the words by ``endings``. Tokens below FREQUENT are words, later ones
    endings."""
    rng = np.random.default_rng(seed)
    full = np.r_[np.full(FREQUENT, 0.01), np.asarray(endings) + 1.0]
    full[: len(words)] += words
    classes = np.add.reduceat(full, STARTS) + 1.0
    return {
        "input": (rng.standard_normal((FREQUENT + ENDING_CLASSES, 3 * STATE)) * 0.3).astype(np.float32),
        "state": (rng.standard_normal((STATE, 3 * STATE)) * STATE**-0.5).astype(np.float32).T.copy(),
        "class": np.zeros((CLASSES, STATE), np.float32),
        "class_bias": np.log(classes / classes.sum()).astype(np.float32),
        "member": np.zeros((len(full), STATE), np.float32),
        "member_bias": np.log(full).astype(np.float32),
    }


def lanes(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out in ``width`` lanes of about equal length: the text number and the
    position in it of every (step, lane), or -1 where a lane has ended. Longer lanes
    come first."""
    heap = [(0, i) for i in range(min(width, len(texts)) or 1)]
    own: list[list[int]] = [[] for _ in heap]
    for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
        size, lane = heapq.heappop(heap)
        own[lane].append(k)
        heapq.heappush(heap, (size + len(texts[k]), lane))
    steps = max(size for size, _ in heap)
    own = [own[lane] for _, lane in sorted(heap, reverse=True)]
    text, place = np.full((steps, len(own)), -1, np.int32), np.zeros((steps, len(own)), np.int32)
    for lane, ks in enumerate(own):
        at = 0
        for k in ks:
            n = len(texts[k])
            text[at : at + n, lane], place[at : at + n, lane] = k, np.arange(n)
            at += n
    return text, place


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by the tangent, which is faster than the exponential."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def loss_slopes(x: np.ndarray, chosen: np.ndarray, scale: np.float32) -> np.ndarray:
    """The softmax of each column less one at its chosen place, times ``scale``. In place."""
    x -= x.max(0)
    np.exp(x, out=x)
    x *= scale / x.sum(0)
    x[chosen, np.arange(len(chosen))] -= scale
    return x


def log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax of each column at one place. Changes ``x``."""
    x -= x.max(0)
    own = x[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(x, out=x).sum(0))


def weighed(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """One column of sums for each state. Columns make the sums over classes fast."""
    x = weights @ states.T
    x += bias[:, None]
    return x


def by_class(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """An order that puts tokens of one class together, the classes in that order, and
    where each class that occurs stands in it."""
    classes = CLASS_OF[tokens]
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    bounds = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
    return order, classes, [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]


def members(values: Net, c: int) -> tuple[np.ndarray, np.ndarray]:
    """Views of the weights and biases, or of their slopes, of the members of a class."""
    own = slice(STARTS[c], STARTS[c] + SIZES[c])
    return values["member"][own], values["member_bias"][own]


def run_window(net: Net, before: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States after each step of a window. ``before``: the tokens read; ``fresh``: where a
    text begins. ``keep`` collects what the way back needs. Inside, lanes are columns,
    so that each gate lies in unbroken memory."""
    states = np.empty((len(before), STATE, before.shape[1]), np.float32)
    # One place for each step, or one that all steps use.
    steps = 1 if keep is None else len(before)
    olds, owns, gates, news = (np.empty((steps, n * STATE, before.shape[1]), net["state"].dtype) for n in (1, 3, 2, 1))
    state = state.T
    for t in range(len(before)):
        old, own, gate, new = olds[t % steps], owns[t % steps], gates[t % steps], news[t % steps]
        given = net["input"][before[t]].T.copy()
        np.multiply(state, ~fresh[t], out=old)
        np.matmul(net["state"], old, out=own)
        sigmoid(np.add(given[: 2 * STATE], own[: 2 * STATE], out=gate))
        np.multiply(gate[STATE:], own[2 * STATE :], out=new)
        new += given[2 * STATE :]
        np.tanh(new, out=new)
        state = np.subtract(old, new, out=states[t])
        state *= gate[:STATE]
        state += new
    if keep is not None:
        keep += [olds, owns[:, 2 * STATE :], gates[:, :STATE], gates[:, STATE:], news]
    return states.transpose(0, 2, 1), state.T


def log_chances(net: Net, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Natural log probability of each token: of its class, and of the member in it."""
    order, classes, found = by_class(tokens)
    states, tokens = states[order], tokens[order]
    chances = log_share(weighed(states, net["class"], net["class_bias"]), classes)
    for c, rows in found:
        chances[rows] += log_share(weighed(states[rows], *members(net, c)), tokens[rows] - STARTS[c])
    out = np.empty_like(chances)
    out[order] = chances
    return out


def even_lanes(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``lanes``, but all texts in a row are cut into lanes of equal length. A text
    that goes on in the next lane starts there without state, which training can bear."""
    sizes = np.array([len(t) for t in texts])
    total = sizes.sum()
    steps = -(-total // width)
    text, place = np.full(steps * width, -1, np.int32), np.zeros(steps * width, np.int32)
    text[:total] = np.repeat(np.arange(len(texts)), sizes)
    place[:total] = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return text.reshape(width, steps).T, place.reshape(width, steps).T


def windows(texts: list[np.ndarray], width: int, length: int, layout=lanes):
    """Windows of the lanes that have not ended: text numbers, tokens, the tokens before them and fresh starts.
    The last token of a text is its end, which is also what stands before its first."""
    text, place = layout(texts, width)
    first = np.cumsum([0, *[len(t) for t in texts[:-1]]])
    flat = np.concatenate(texts).astype(np.int32)
    at = np.where(text >= 0, first[text] + place, 0)
    fresh = place == 0
    before = np.where(fresh, flat[-1], flat[np.maximum(at - 1, 0)])
    for a in range(0, len(text), length):
        part = np.s_[a : a + length, : np.count_nonzero(text[a] >= 0)]
        yield text[part], flat[at[part]], before[part], fresh[part]


def log_likelihoods(net: Net, texts: list[np.ndarray], width: int = 256, length: int = 32) -> np.ndarray:
    """Natural log likelihood of each complete text (arrays of tokens, the end last)."""
    out = np.zeros(len(texts))
    if not texts:
        return out
    state = None
    for text, tokens, before, fresh in windows(texts, width, length):
        state = np.zeros((text.shape[1], STATE), np.float32) if state is None else state[: text.shape[1]]
        states, state = run_window(net, before, fresh, state)
        real = text >= 0
        out += np.bincount(text[real], log_chances(net, states[real], tokens[real]), len(texts))
    return out


def train(net: Net, texts: list[np.ndarray], updates: int | None = None, passes: int = 1, width: int = 256, length: int = 24, rate: float = 0.05) -> Net:
    """Truncated backpropagation through time: one update (Adagrad) per window, until all
    texts were used ``passes`` times or there were ``updates``."""
    net = {k: v.copy() for k, v in net.items()}
    past = {k: np.full_like(v, 1e-3) for k, v in net.items()}
    done = 0
    for _ in range(passes if texts else 0):
        state = None
        for text, tokens, before, fresh in windows(texts, width, length, even_lanes):
            state = np.zeros((text.shape[1], STATE), np.float32) if state is None else state[: text.shape[1]]
            state, slopes = slopes_of(net, text >= 0, tokens, before, fresh, state)
            for k, g in slopes.items():
                past[k] += g * g
                g *= rate
                g /= np.sqrt(past[k])
                net[k] -= g
            done += 1
            if done == updates:
                return net
    return net


def slopes_of(net: Net, real: np.ndarray, tokens: np.ndarray, before: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, Net]:
    """The state after a window, and the slopes of its mean loss per lane and step."""
    keep: list = []
    states, last = run_window(net, before, fresh, state, keep)
    order, classes, found = by_class(tokens[real])
    places, scale = np.flatnonzero(real)[order], np.float32(1 / max(1, len(order)))
    flat, wanted = states.reshape(-1, STATE)[places], tokens.reshape(-1)[places]
    slopes = {k: np.zeros_like(net[k]) for k in ("member", "member_bias")}
    wrong = loss_slopes(weighed(flat, net["class"], net["class_bias"]), classes, scale)
    slopes["class"], slopes["class_bias"] = wrong @ flat, wrong.sum(1)
    back = wrong.T @ net["class"]
    for c, rows in found:
        own, (weights, bias), (to_weights, to_bias) = flat[rows], members(net, c), members(slopes, c)
        wrong = loss_slopes(weighed(own, weights, bias), wanted[rows] - STARTS[c], scale)
        to_weights[:], to_bias[:] = wrong @ own, wrong.sum(1)
        back[rows] += wrong.T @ weights
    to_states = np.zeros((before.size, STATE), states.dtype)
    to_states[places] = back
    to_states = to_states.reshape(states.shape).transpose(0, 2, 1).copy()
    # What the slopes at a state are multiplied by on their way into its step.
    old, own, stay, reset, new = keep
    by_new = (1 - stay) * (1 - new * new)
    by_stay, by_reset = (old - new) * stay * (1 - stay), own * reset * (1 - reset)
    goes_on, back_in = ~fresh, net["state"].T.copy()
    to_own, later = np.empty((len(before), 3 * STATE, before.shape[1]), states.dtype), np.zeros_like(to_states[0])
    to_new = np.empty_like(to_states)
    for t in range(len(before) - 1, -1, -1):
        up = later + to_states[t]
        np.multiply(up, by_new[t], out=to_new[t])
        np.multiply(up, by_stay[t], out=to_own[t, :STATE])
        np.multiply(to_new[t], by_reset[t], out=to_own[t, STATE : 2 * STATE])
        np.multiply(to_new[t], reset[t], out=to_own[t, 2 * STATE :])
        later = np.multiply(up, stay[t], out=up)
        later += back_in @ to_own[t]
        later *= goes_on[t]
    slopes["state"] = (to_own @ old.transpose(0, 2, 1)).sum(0)
    to_own[:, 2 * STATE :] = to_new
    to_input = to_own.transpose(0, 2, 1).reshape(-1)
    # Of the same type object as the values added: arrays of a net that came with a task have
    # an equal type of their own, for which ``add.at`` is many times slower.
    slopes["input"] = np.zeros(net["input"].shape, to_input.dtype)
    cells = before.reshape(-1, 1) * np.intp(3 * STATE) + np.arange(3 * STATE)
    np.add.at(slopes["input"].reshape(-1), cells.reshape(-1), to_input)
    return last, slopes
