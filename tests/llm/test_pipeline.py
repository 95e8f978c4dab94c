"""The stages from raw documents to packed sequences, one after the other."""

from collections import defaultdict

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    given = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} < given
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_stages_take_empty_tables_and_rows_without_values(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    bare = spark.createDataFrame([(None, None, None, None, None)] * 2 + [(1, "", None, "s", 0)], docs.schema)
    for table in (docs.limit(0), bare):
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            found = stage(spark, table, small)
            assert number == 4 or found.columns == docs.columns, name
            found.collect()
