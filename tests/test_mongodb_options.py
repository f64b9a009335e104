"""Option maps for the MongoDB connector (no server or connector is needed to build them)."""

from zoneflow.sources.mongodb import read_options, write_options


def test_write_options_append_with_json_conversion():
    # A made-up connection string for the test.
    opts = write_options("mongodb://host:27017", "db", "trade_feeds", comment="Comment 05/12/2026, 13:04:05")
    assert opts == {"connection.uri": "mongodb://host:27017", "database": "db", "collection": "trade_feeds",
                    "convertJson": "any", "comment": "Comment 05/12/2026, 13:04:05"}


def test_write_options_upsert_by_key():
    opts = write_options("mongodb://host", "db", "c", id_fields=["CustomerId", "Trading_Date_YYYY"], upsert=True)
    assert opts["idFieldList"] == "CustomerId,Trading_Date_YYYY"
    assert opts["operationType"] == "replace" and opts["upsertDocument"] == "true"


def test_read_options_with_partitioner():
    opts = read_options("mongodb://host", "db", "c", partitioner="ShardedPartitioner")
    assert opts["partitioner"] == "ShardedPartitioner" and opts["collection"] == "c"
