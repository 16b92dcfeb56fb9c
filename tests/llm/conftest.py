"""Fixtures for writing corpus tables to temporary directories."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import create_arrow_table

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a factory that writes corpus tables to a new directory. Omitted tables are empty."""

    def write_corpus(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            pq.write_table(
                create_arrow_table(rows_by_table.get(name, []), schema),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    return write_corpus
