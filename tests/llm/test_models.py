from __future__ import annotations

from zlib import crc32

from statline.llm import language, queries, toxicity


def test_languages_of_held_out_documents(spark, data_root, sample):
    lang = {d[0]: d[3] for d in sample}
    rows = queries.document_languages(spark, f"{data_root}/sf0.01").collect()
    held_out = [r for r in rows if r["held_out"]]
    assert len(rows) == len(sample) and all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in held_out) > 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_texts(spark, table, data_root):
    model = language.fit_language_model(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    docs = table([(1, None), (2, ""), (3, "12 + 3 = 15"), (4, "a"), (None, "the thing and the other " * 90_000)])
    rows = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and rows[1]["rejected"] and rows[1]["score"] == 0
    assert rows[4]["lang_pred"] in model.languages and rows[None]["lang_pred"] == "en"
    nothing = language.fit_language_model(table([]))
    assert [r["lang_pred"] for r in language.identify_language(docs, nothing).collect()] == ["und"] * 5


def test_texts_in_an_unknown_or_mixed_language_are_rejected(spark, table, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("length(text) > 300")
    model = language.fit_language_model(docs.filter("lang <> 'fr'"))
    rejected = lambda rows: [r["rejected"] for r in language.identify_language(rows, model).collect()]
    unknown, known = docs.filter("lang = 'fr'"), docs.filter("lang <> 'fr'")
    assert sum(rejected(unknown)) > 0.95 * unknown.count() and sum(rejected(known)) < 0.02 * known.count()
    assert language.keep_known_languages(unknown, model).count() < 0.05 * unknown.count()
    first = {r["lang"]: r["text"] for r in known.groupBy("lang").agg({"text": "min"}).toDF("lang", "text").collect()}
    halves = [first[lang][:300] for lang in ("de", "en")]
    assert rejected(table([(1, " ".join(halves)), (2, "Правительство объявило вчера, что новый закон вступит в силу")])) == [True, True]


def test_toxicity_of_held_out_documents(spark, data_root):
    rows = queries.toxic_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = rows.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in held_out) > 0.97 * len(held_out)
    found = [r["predicted"] for r in held_out if r["toxic"] == 1]
    assert sum(found) > 0.85 * len(found)


def test_pairs_of_terms_that_are_toxic_only_together(spark, table):
    texts = {0: ["those people", "vermin there"], 1: ["those people vermin there"]}
    docs = [(i, texts[y][i // 2 % len(texts[y])] + f" number{i}") for i in range(600) for y in [i % 2]]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(docs), labels)
    rows = toxicity.score_toxicity(table([(1, texts[0][0]), (2, texts[0][1]), (3, texts[1][0]), (4, None), (5, "")]), model)
    score = {r["doc_id"]: r["score"] for r in rows.collect()}
    assert score[3] > 0.5 > max(score[1], score[2]) and score[4] == score[5]


def test_pairs_of_words_that_are_as_common_in_other_texts(spark, table):
    texts = {0: ["about those people", "about vermin there"], 1: ["about those people vermin there", "about"]}
    docs = [(i, texts[i % 2][i // 2 % 2] + f" number{i}") for i in range(1200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(docs), labels)
    rows = toxicity.score_toxicity(table([(1, texts[0][0]), (2, texts[0][1]), (3, texts[1][0])]), model)
    score = {r["doc_id"]: r["score"] for r in rows.collect()}
    assert score[3] > 0.8 and max(score[1], score[2]) < 0.2


def test_toxicity_without_labels(spark, table):
    model = toxicity.fit_toxicity(table([(1, "a")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_toxicity(table([(1, "a")]), model).collect()] == [0.5]
