"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ratecraft.session import checkpoint_dir


def test_every_stage_takes_out_what_it_should(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(f"w{int(3000 * rng.random() ** 2)}" for _ in range(n))
    passage, item = "\n".join(prose(15) for _ in range(4)), prose(30)
    texts = {k: prose(120) for k in range(40)}
    texts |= {40: texts[3], 41: texts[3] + " more", 42: f"{texts[4]}\n{passage}", 43: f"{passage}\n{prose(90)}",
              44: passage, 45: f"{prose(60)} {item} {prose(60)}", 46: "too short", 47: None, 48: "", 49: "same words " * 60,
              50: f"\n{passage}\n\n"}
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name, rows, schema in [
            ("documents", [(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
             "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(k, 1, 0) for k in texts if k not in (46, 47, 48, 49)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item), (2, None)], "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert set(left["quality rules"]) == set(texts) - {46, 47, 48, 49}
    # 40 repeats 3 as a whole, so nothing of it is left either.
    assert set(left["line dedup"]) == set(left["quality rules"]) - {40, 44, 50}
    assert left["line dedup"][43] == texts[43].removeprefix(passage + "\n")
    assert set(left["line dedup"]) - set(left["near duplicates"]) == {41}
    assert set(left["near duplicates"]) - set(left["benchmark decontamination"]) == {45}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids == {k: library.encode(t).ids for k, t in left["benchmark decontamination"].items()}
    kept = [name for name in os.listdir(checkpoint_dir(spark).removeprefix("file:")) if name.startswith("near-copies")]
    assert len(kept) == 1   # of the stages run one by one above
