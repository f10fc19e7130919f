"""The cleaning job from documents to piece ids, on small made-up texts."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, documents, benchmark, labels):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("benchmark", benchmark, "item_id long, text string"),
                               ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    chosen = random.Random(11)
    words = ["".join(chosen.choice("aeiourst") for _ in range(chosen.randint(3, 8))) for _ in range(500)]

    def prose(count):
        return " ".join(chosen.choice(words) for _ in range(count))

    # Made-up insults mark the toxic texts; the credential is invented too.
    texts = {i: prose(40) + (" you grumblefoot you " if i % 5 == 0 else " ") + prose(10) for i in range(400)}
    item = prose(20)
    texts |= {1001: texts[1], 1002: texts[2] + " more", 1003: f"{prose(30)} {item} {prose(30)}", 1004: prose(30) + " password=hunter22xy", 1005: None, 1006: ""}
    rows = [(i, text, "en", None, len(text or "")) for i, text in texts.items()]
    write_tables(spark, tmp_path, rows, [(1, item), (2, None)], [(i, 1, int(i % 5 == 0)) for i in range(400)])
    kept = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {i for i in range(400) if i % 5} | {1004, 1005, 1006}


def test_empty_tables_give_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
