"""Steps that clean a corpus give back documents with all their columns."""

import numpy as np
import pytest

from tablescope.llm.decontaminate import drop_contaminated
from tablescope.llm.repeats import cut_repeats
from tablescope.llm.simhash import keep_one_of_each
from tablescope.llm.toxicity import drop_toxic

NAMES = ["n_words", "items", "spans", "n_bytes", "_row", "row", "_scored", "_toxicity", "score", "_key", "_text", "pack", "c0", "Text2"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefg"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(12)] + [None, ""]
    rows = [(i, t, *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"`{n}` string" for n in NAMES]]))


@pytest.fixture(scope="module")
def others(spark):
    return {
        "labels": spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, "these ten words stand in none of all the documents here")], "item_id long, text string"),
    }


@pytest.mark.parametrize("stage", [
    lambda d, o: drop_toxic(d, o["labels"]),
    lambda d, o: keep_one_of_each(d),
    lambda d, o: cut_repeats(d),
    lambda d, o: drop_contaminated(d, o["benchmark"]),
], ids=["toxic", "near duplicates", "repeats", "benchmark"])
def test_columns_stay_as_they_are(docs, others, stage):
    got = stage(docs, others)
    assert got.columns == docs.columns
    have, want = ({r.doc_id: tuple(r) for r in d.collect()} for d in (got, docs))
    assert set(have) >= set(range(12))
    assert all((a[0], a[1] or "", *a[2:]) == (b[0], b[1] or "", *b[2:]) for a, b in ((have[i], want[i]) for i in have))
