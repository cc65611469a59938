"""Languages of real sentences, with wrong or missing declarations and rows in no language."""

from __future__ import annotations

from citeweave.llm import languages

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog while the children were watching from the house with their mother",
    "de": "der schnelle braune fuchs springt über den faulen hund und die kinder sehen ihnen aus dem haus ihrer mutter zu",
    "fr": "le renard brun saute par dessus le chien paresseux pendant que les enfants regardent depuis la maison de leur mère",
    "es": "el rápido zorro marrón salta sobre el perro perezoso mientras los niños miran desde la casa de su madre",
}


def page_rows():
    rows = []
    for i in range(400):
        language = list(SENTENCES)[i % 4]
        words = SENTENCES[language].split()
        text = " ".join(words[(i * 7 + k * 3) % len(words)] for k in range(25))
        rows.append((i, text, language if i % 10 else "en", {"en": "org", "es": "es"}.get(language, "net"), f"{language}.example.test"))
    return rows


def test_evidence_is_fused(spark):
    rows = page_rows()
    rows += [
        (900, None, None, "net", "fr.example.test"),
        (901, "", "de-AT", "net", None),
        (902, "xq zzkq wvxj qqpz kjxw zvbq xxwq jqvz " * 5, None, None, None),
        (903, None, None, None, None),
        (904, SENTENCES["es"], "en", "org", "en.example.test"),
        (904, SENTENCES["es"], "en", "org", "en.example.test"),
    ]
    found = languages.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string"))
    got = {r.id: r for r in found.collect()}
    assert found.count() == len(rows)
    right = sum(got[i].language == list(SENTENCES)[i % 4] for i in range(400))
    assert right >= 396
    assert got[900].language == "fr" and got[901].language == "de"
    assert not got[902].accepted and got[903].accepted
    assert got[904].language == "es"
    assert all(0 <= r.confidence <= 1 for r in got.values())


def test_odd_documents(spark, odd_documents, no_documents):
    kept = languages.accepted_documents(odd_documents)
    assert kept.columns == odd_documents.columns and kept.exceptAll(odd_documents).isEmpty()
    assert languages.accepted_documents(no_documents).isEmpty()


def test_declared_languages_of_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    both = languages.document_languages(spark, medium_dir).join(docs, "doc_id")
    assert both.filter("language = lang").count() >= 0.98 * docs.count()
    pages = languages.page_languages(spark, medium_dir)
    assert pages.filter("accepted").count() >= 0.98 * spark.read.parquet(f"{medium_dir}/pages.parquet").count()
