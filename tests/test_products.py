import numpy as np
import pandas as pd
from tablecraft.operators.similarity import rounded


def test_halves_round_up_like_sql(spark):
    values = [2.0**-10, 3 * 2.0**-10, 0.1234567885, 0.1234567895, 1.0, 0.3]
    table = spark.createDataFrame([(v,) for v in values], "v double").selectExpr("round(v, 9)")
    assert rounded(np.array(values), 9).tolist() == [r[0] for r in table.collect()]
