import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter

import pytest
from threadmill.plans import discovery
from threadmill.plans.cleaning import deduplicated_items, materialized_silver
from threadmill.plans.extraction import ClaimGraphInputs
from threadmill.plans.ingestion import decode_topic_messages

DAY = 86_400


@pytest.fixture(scope="module")
def run(spark, tables_dir):
    return ClaimGraphInputs(spark, tables_dir)


@pytest.fixture(scope="module")
def silver(run):
    return run.silver.collect()


@pytest.fixture(scope="module")
def claims(run):
    return run.claim_rows.collect()


def test_schema_drafts_lose_nothing_and_stay(spark, tables_dir, scratch_dir):
    draft = discovery.draft_domain_schema(spark, tables_dir, drafts_path=scratch_dir).collect()
    key = lambda r: (r.kind, r.name, r.head_type, r.tail_type)
    found = {key(r) for r in discovery.summarize_domain(spark, tables_dir).collect()}
    types, relations = (spark.read.parquet(f"{tables_dir}/{name}.parquet").collect() for name in ("entity_types", "relation_types"))
    declared = {("entity_type", r.name, None, None): r for r in types} | {("relation_type", r.name, r.head, r.tail): r for r in relations}
    assert {key(r): r.status for r in draft} == {
        k: "kept" if k in found and k in declared else "new" if k in found else "unused" for k in found | declared.keys()
    }
    languages = Counter(r.lang for r in materialized_silver(spark, tables_dir).collect())
    assert {r.language for r in draft} == {min(languages, key=lambda lang: (-languages[lang], lang))}
    assert all(r.examples == declared[key(r)].examples and r.support is None for r in draft if r.status == "unused")
    with pytest.raises(Exception, match="(?i)exist"):
        discovery.draft_domain_schema(spark, tables_dir, drafts_path=scratch_dir)
    discovery.draft_domain_schema(spark, tables_dir, "v5", scratch_dir)
    (file,) = [f for f in os.listdir(f"{scratch_dir}/v4") if f.startswith("part-")]
    with open(f"{scratch_dir}/v4/{file}") as document:
        assert len(json.loads(document.read())["types"]) == len(draft)
