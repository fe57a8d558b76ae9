import os

import corpus_pipeline
from ledgerlake.llm.subwords import Subwords
from ledgerlake.llm.jobs import tokenizer_definition

from .texts import documents

# Documents made up for the test.
STORY = "The {0} sat by the window and looked at the rain that was falling on the street near {0} house. It is not a long story but it is told with care to every {0} in the {0} town, and you can read it {1}."
SHARED = "all rights to this passage of some length are held by the people who wrote it down for us in the year of the flood"
LEAK = "what is the name of the river that runs through the old capital and ends in the northern sea"


def test_every_stage_takes_effect(spark, tmp_path):
    word = lambda i: "abcdefghij"[i] * 3
    texts = [STORY.format(word(i), word(i + 1)) for i in range(5)]
    texts += [texts[0], texts[1] + " " + SHARED, texts[2].replace(word(2), "zzz") + " " + SHARED, texts[3].replace(word(3), "yyy") + " " + LEAK, "buy### now$$$ " * 30, None, ""]
    documents(spark, texts, n_chars=1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    assert {0, 2, 3, 4} <= set(out) and not {5, 8, 9, 10, 11} & set(out)
    coder = Subwords(tokenizer_definition())
    flood = coder.encode_words(["flood"])[0][0]
    assert sum(flood in ids for ids in out.values()) == 1
    assert os.environ["TOKENIZER_DIR"]


def test_no_documents(spark, tmp_path):
    documents(spark, ["x"], n_chars=1).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
