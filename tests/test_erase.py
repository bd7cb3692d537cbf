from pyspark.sql import functions as F

from threadmill.functions.text import mask_mentions, salted_name_hash
from threadmill.session import cut_lineage

# Made-up salt for the test.
SALT = "test-salt"


def rows(df, *ignored):
    return df.drop(*ignored).select(*sorted(set(df.columns) - set(ignored)))


def same(left, right, *ignored):
    left, right = cut_lineage(rows(left, *ignored)), cut_lineage(rows(right, *ignored))
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_a_noncharacter_in_a_text_does_not_shield_a_name(spark):
    # Texts made up for the test.
    texts = ["﷐u/Ann and u/bob", "﷑﷒ u/ann﷑﷐", "plain ﷐"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ann, bob = (r[0][:16] for r in spark.createDataFrame([("ann",), ("bob",)], "n string").select(salted_name_hash(F.col("n"), SALT)).collect())
    got = [r[0] for r in df.select(mask_mentions(F.col("t"), SALT)).collect()]
    assert got == [f"﷐u/{ann} and u/{bob}", f"﷑﷒ u/{ann}﷑﷐", "plain ﷐"]
