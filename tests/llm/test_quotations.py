"""Which message a reply answers. All messages are made up for these tests."""

from roadflow.llm import quotations


def parents(spark, rows):
    return {r.id: r.parent for r in quotations.link_replies(spark.createDataFrame(rows, "id long, thread long, sent long, text string")).collect()}


def test_nested_quote_links_where_the_parent_is_missing(spark):
    rows = [(1, 9, 1, "Shall we meet?"), (3, 9, 3, "> A lost reply.\n>\n> > Shall we meet?\n\nGood."), (4, 9, 4, "> Good.\n>\n> > Shall we meet?\n\nFine.")]
    assert parents(spark, rows) == {1: None, 3: 1, 4: 3}


def test_quote_links_to_the_latest_earlier_writer(spark):
    rows = [(i, 9, i, "Yes.") for i in range(0, 400, 2)] + [(i, 9, i, "> Yes.\n\nNo.") for i in range(1, 400, 2)]
    assert parents(spark, rows) == {i: i - 1 if i % 2 else None for i in range(400)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # now the passage runs over several ranges
    try:
        assert parents(spark, rows) == {i: i - 1 if i % 2 else None for i in range(400)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
