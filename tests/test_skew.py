import pytest

from lotledger.operators import skew


@pytest.fixture(scope="module")
def tables(spark):
    # A hot key, keys that are missing, a key without a parent, and ordinary ones.
    keys = ["hot"] * 60 + [None] * 30 + ["stray"] + [f"k{i}" for i in range(20)]
    big = spark.createDataFrame([(f"r{i}", k) for i, k in enumerate(keys)], "row_id string, key string")
    keyed = spark.createDataFrame([("hot", 1), (None, 2)] + [(f"k{i}", i + 10) for i in range(30)], "key string, value int")
    return big, keyed


def rows(df):
    return sorted(df.select("row_id", "key", "value").collect(), key=repr)


def test_hot_keys_hold_more_than_their_share(tables):
    big, _ = tables
    assert [r.key for r in skew.hot_keys(big, "key", 0.1).collect()] == ["hot"]
    assert skew.hot_keys(big.limit(0), "key").count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_a_plain_join(tables, how):
    big, keyed = tables
    assert rows(skew.split_join(big, keyed, "key", how, 0.1)) == rows(big.join(keyed, "key", how))


def test_missing_keys_match_nothing(tables):
    big, keyed = tables
    assert rows(skew.join_known_keys(big, keyed, "key", "row_id")) == rows(big.join(keyed, "key", "left"))


def test_rows_with_keys_with_few_and_many_keys(tables, monkeypatch):
    big, keyed = tables
    want = sorted(big.join(keyed, "key", "left_semi").collect())
    assert sorted(skew.rows_with_keys(big, keyed, "key").select(*want[0].asDict()).collect()) == want
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 3)
    assert sorted(skew.rows_with_keys(big, keyed, "key").select(*want[0].asDict()).collect()) == want


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("few, some", [(500_000, 4_000_000), (3, 4_000_000), (3, 5)])
def test_filter_join_equals_a_plain_join(tables, monkeypatch, few, some, how):
    big, keyed = tables
    monkeypatch.setattr(skew, "BROADCAST_KEYS", few)
    monkeypatch.setattr(skew, "BROADCAST_HASHES", some)
    found, plain = (df.select("row_id", "key").collect() for df in (skew.filter_join(big, keyed, "key", how), big.join(keyed, "key", how)))
    assert sorted(found, key=repr) == sorted(plain, key=repr)
