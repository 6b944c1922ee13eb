"""Naive Bayes in plain Python, to compare with."""

import math
from collections import Counter, defaultdict

D = 1 << 20


class Model:
    """Naive Bayes over dictionaries."""

    def __init__(self, kind, alpha):
        self.kind, self.alpha, self.n, self.totals = kind, alpha, Counter(), defaultdict(Counter)

    def values(self, vector):
        norm = math.sqrt(sum(v * v for _, v in vector))
        return {b: v / norm if self.kind == "mnb" else 1 for b, v in vector}

    def add(self, rows):
        for _, label, _, _, vector in rows:
            self.n[label] += 1
            self.totals[label].update(self.values(vector))
        return self

    def predict(self, vector):
        scores = {}
        for c in (0, 4):
            if self.n[c]:
                total, a = self.totals[c], self.alpha
                scores[c] = math.log(self.n[c] / sum(self.n.values()))
                if self.kind == "mnb":
                    scores[c] += sum(x * math.log((total[b] + a) / (sum(total.values()) + a * D)) for b, x in self.values(vector).items())
                else:
                    p = {b: (k + a) / (self.n[c] + 2 * a) for b, k in total.items()}
                    never = a / (self.n[c] + 2 * a)
                    scores[c] += sum(math.log1p(-q) for q in p.values()) + (D - len(p)) * math.log1p(-never)
                    scores[c] += sum(math.log(p.get(b, never)) - math.log1p(-p.get(b, never)) for b, _ in vector)
        return 4 if 4 in scores and (0 not in scores or round(scores[4], 9) > round(scores[0], 9)) else 0
