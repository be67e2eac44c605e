"""Exact duplicates against plain SQL and plain Python."""

from collections import defaultdict
from hashlib import sha256
import re

import duckdb
from pyspark.sql import functions as F

from tests.llm.texts import no_documents, odd_documents
from tideload.io import table_path
from tideload.llm import exact_dedup, jobs


def test_duplicates_equal_the_sql(spark, sf0001):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{table_path(sf0001, 'documents')}'")
        want = db.execute(exact_dedup.EQUAL_TEXTS_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_duplicates(spark, sf0001).collect())) == sorted(want)


def test_odd_rows_keep_one_of_each_text(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        want += [(i, ids[0], len(ids), at == 0, sha256(text.encode()).hexdigest()) for at, i in enumerate(ids)]
    # With a hash of 4 bits most texts collide, and only their bytes tell them apart.
    for hashed in (exact_dedup.content_hash, lambda text: F.unhex(F.substring(F.md5(text), 1, 1))):
        got = exact_dedup.equal_texts(docs, hashed=hashed).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert exact_dedup.equal_texts(no_documents(spark)).count() == 0
