import json

import pytest

from closebell import Store
from closebell.sources.database import Database
from closebell.sources.documents import read_documents
from tests.support import failing_write, settings, write_tables


def documents(store: Store, name: str) -> dict:
    return {
        doc_name: json.loads(text)
        for doc_name, text in read_documents(
            store.spark, store.location(name)
        ).collect()
    }


def records(report_df) -> list[dict]:
    return json.loads(
        json.dumps([row.asDict() for row in report_df.collect()], default=float)
    )


def test_database_reads_spark_conf_and_hides_password_in_repr(spark):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)
    # Dummy URL and password; no connection is opened.
    jdbc_conf = {
        "spark.closebell.jdbc.url": "jdbc:postgresql://db.example/bi",
        "spark.closebell.jdbc.password": "sesame",
    }
    with settings(spark, jdbc_conf):
        database = Database.from_settings(spark)
    assert database.properties == {"password": "sesame"} and "sesame" not in repr(
        database
    )
