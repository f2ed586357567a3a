"""Revenue estimates against fits that leave one movie out."""

import math
import random
from types import SimpleNamespace

import numpy as np

from reelhouse.plans.analytics import estimated_revenues

SCHEMA = "movie_id_old long, budget long, revenue long"


def estimates(spark, rows):
    silver = SimpleNamespace(movie_infos=spark.createDataFrame(rows, SCHEMA))
    return {r["movie_id_old"]: r["estimate_USD"] for r in estimated_revenues(silver).collect()}


def test_estimates_leave_the_own_revenue_out(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([None, int(math.exp(draw.gauss(15, 2)))]), draw.choice([None, int(math.exp(draw.gauss(16, 2)))])) for i in range(60)]
    found = estimates(spark, rows)
    for i, budget, _ in rows:
        others = [(b, r) for j, b, r in rows if j != i and r]
        fit = [(math.log(b), math.log(r)) for b, r in others if b]
        want = np.polyval(np.polyfit(*zip(*fit), 1), math.log(budget)) if budget else np.mean([math.log(r) for _, r in others])
        assert math.isclose(math.log(found[i]), want, rel_tol=1e-6)


def test_estimates_from_few_movies(spark):
    assert estimates(spark, []) == {}
    found = estimates(spark, [(1, 5, 100), (2, None, None), (3, 5, None)])
    assert found[1] is None and math.isclose(found[2], 100) and math.isclose(found[3], 100)
