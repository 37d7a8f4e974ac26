"""The whole corpus pipeline on small tables of odd rows, made up for the tests."""

import random

import corpus_pipeline


def _store(spark, folder, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_odd_documents(spark, workdir):
    rng = random.Random(6)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))

    copied, long = prose(200), prose(9000)
    texts = [None, "", " \n", "too short", "no " * 400, copied, copied, copied + " end", long, prose(80) + " mail me@example.org " + prose(80)]
    texts += [prose(150) for _ in range(20)]
    _store(spark, workdir, [(i, text, None, None, None) for i, text in enumerate(texts)], [(i, 1, 0) for i in range(10, 30)])
    pieces = corpus_pipeline.run(spark, workdir).collect()
    kept = {piece.doc_id for piece in pieces}
    assert kept <= set(range(5, 30)) and len(kept & {5, 6, 7}) == 1 and 8 in kept and set(range(10, 30)) <= kept
    places = {}
    for piece in pieces:
        places.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 4096


def test_no_documents(spark, workdir):
    _store(spark, workdir, [], [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
