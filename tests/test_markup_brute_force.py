"""normalize_markup against a direct Python rendering of the same ordered rules."""

import re

from pyspark.sql import functions as F

from patmill.functions.text import MARKUP_RULES
from patmill.plans.record_checks import normalize_markup


def python_markup(text):
    if text is None:
        return None
    for open_tag, close_tag, new_tag, action in MARKUP_RULES:
        if close_tag is None:
            text = re.sub(f"<{open_tag}/>", "", text)
            continue
        pattern = re.compile(f"<{open_tag}>(.*?)</{close_tag}>")

        def repl(m, new_tag=new_tag, action=action):
            body = {"keep": m.group(1), "upper": m.group(1).upper(), "drop": ""}[action]
            return f"<{new_tag}>{body}</{new_tag}>" if new_tag else body
        text = pattern.sub(repl, text)
    return text


def test_markup_matches_python_rules(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = (spark.read.parquet(f"{root}/patent_records.parquet")
           .select("file_idx", "family_pos", "patent_pos", F.posexplode("abstracts").alias("i", "a"))
           .select("file_idx", "family_pos", "patent_pos", (F.col("i") + 1).alias("position"),
                   F.col("a")["text"].alias("text")).distinct())
    want = {(r.file_idx, r.family_pos, r.patent_pos, r.position): python_markup(r.text) for r in raw.collect()}
    got = {(r.file_idx, r.family_pos, r.patent_pos, r.position): r.text
           for r in normalize_markup(spark, root).collect()}
    assert got == want
    assert any("<bold>" in (v or "") for v in got.values())
