"""Test that percentile bin boundaries are exact and computed without exploding the value arrays."""

from pyspark.sql import functions as F

from ebbwatch.operators import percentiles


def test_bin_boundaries_are_exact_with_ties_and_ids_beyond_double_precision(
    spark, capsys
):
    df = spark.range(0, 5010, 1, 3).select(
        (F.col("id") + 2**60).alias("numero_de_cliente"),
        F.expr("if(id < 7, 202001, 202002) as foto_mes"),
        F.expr("array(double(id % 3), double(hash(id))) as values"),
    )
    boundaries_df = percentiles._find_bin_boundaries(df, 2, 20)
    boundaries_df.explain()
    assert "Generate" not in capsys.readouterr().out

    window_spec = "PARTITION BY foto_mes, pos ORDER BY col, numero_de_cliente"
    exploded_df = df.select("*", F.posexplode("values"))
    bins = exploded_df.selectExpr("*", f"ntile(20) OVER ({window_spec}) bin").groupBy(
        "foto_mes", "pos", "bin"
    )
    first_row = F.min(F.struct("col", "numero_de_cliente")).alias("first")
    expected_df = bins.agg(first_row).select("foto_mes", "pos", "first.*")
    assert sorted(boundaries_df.collect()) == sorted(expected_df.collect())
