"""Running lists of the best rows for many questions at once."""

from __future__ import annotations

import numpy as np

from filingscope.tasks import ship_by_value

LEAST = -(1 << 62)      # below every score
_NO_ID = (1 << 63) - 1  # after every id


class BestRows:
    """The ``top`` rows of highest score for each question, equal scores by smaller id."""

    def __init__(self, questions: int, top: int, kind: type = np.int64) -> None:
        self._none = LEAST if kind is np.int64 else -np.inf
        self.scores = np.full((questions, top), self._none, kind)
        self.ids = np.full((questions, top), _NO_ID, np.int64)

    @property
    def least(self) -> np.ndarray:
        """The score that a row must at least equal, per question."""
        return self.scores[:, -1]

    def add(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows; ``questions`` says which question each one answers."""
        last, last_id = self.scores[questions, -1], self.ids[questions, -1]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        if not better.any():
            return
        questions, scores, ids = questions[better], scores[better], ids[better]
        asked, place = np.unique(questions, return_inverse=True)
        top = self.scores.shape[1]
        place = np.concatenate((np.repeat(np.arange(len(asked)), top), place))
        scores = np.concatenate((self.scores[asked].ravel(), scores))
        ids = np.concatenate((self.ids[asked].ravel(), ids))
        order = np.lexsort((ids, -scores, place))
        firsts = np.searchsorted(place[order], np.arange(len(asked)))
        kept = order[(firsts[:, None] + np.arange(top)).ravel()]
        self.scores[asked] = scores[kept].reshape(-1, top)
        self.ids[asked] = ids[kept].reshape(-1, top)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Question, score and id of every row in the lists, best first."""
        questions, places = np.nonzero(self.scores > self._none)
        return questions, self.scores[questions, places], self.ids[questions, places]


ship_by_value(__name__)
