from ingestkit.operators.amend import flag_active_version


def test_only_the_newest_correction_is_active(spark):
    rows = spark.createDataFrame([
        (1, 10, None, "NB"), (2, 20, None, "NB"),
        (3, 30, 10, "CB"), (4, 40, 10, "CB"), (4, 40, 10, "CB"),  # the later file of statement 10 wins
        (5, 50, 3, "CB"),  # a statement whose id equals another row's file id
        (6, 60, 10, "DB"), (7, 70, None, "CB"),
    ], "meta_info_seq_id long, stmnt_id long, orgnl_stmnt_id long, stmnt_type string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = flag_active_version(rows).select("meta_info_seq_id", "status_flag").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, got)) == [
        (1, "A"), (2, "A"), (3, "I"), (4, "A"), (4, "A"), (5, "A"), (6, "I"), (7, "I")]
