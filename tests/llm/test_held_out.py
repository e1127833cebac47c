"""What held-out documents are marked as must not change any score.  All texts are made up for the test."""

import random
from zlib import crc32

from dockflow.llm import jobs


def test_marks_of_held_out_documents_change_nothing(spark, tmp_path):
    draw = random.Random(2)
    letters = {"aa": "abcdef", "bb": "efghij"}
    docs = []
    for i in range(300):
        lang, rude = draw.choice(("aa", "bb")), i % 4 == 0
        words = ["".join(draw.choices(letters[lang], k=5)) for _ in range(30)]
        docs.append((i, " ".join([*words, *["you zzrude zzfool"] * (3 if rude else 0)]), lang, int(rude)))
    got = []
    for changed in (False, True):
        folder = str(tmp_path / str(changed))
        rows = [(i, text, "zz" if changed and crc32(str(i).encode()) % 5 == 0 else lang,
                 1 - toxic if changed and crc32(str(i).encode()) % 5 == 0 else toxic) for i, text, lang, toxic in docs]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").coalesce(1)
        df.select("doc_id", "text", "lang").write.parquet(f"{folder}/documents.parquet")
        df.select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
        got.append([sorted(map(tuple, job(spark, folder).collect())) for job in (jobs.document_languages, jobs.toxicity_scores)])
    assert got[0] == got[1]
    assert len({r[2] for r in got[0][1]}) > 1 and {r[2] for r in got[0][0]} == {"aa", "bb"}
