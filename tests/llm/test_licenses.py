import re

from regista.llm import licenses as lic

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TEXTS = [
    "Some words.\nReleased under the MIT License. And again: under the (MIT) license!",
    "Licensed under the Apache License, Version 2.0.",
    "Licensed under CC BY-NC 4.0; cc-by-nc cc by nc",
    "This work is licensed under the GNU General Public License, version 3.",
    "Redistribution and use, in source and binary forms, with or without any modification, are permitted provided that the following conditions are met",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the software",
    "The mit license is under the table; a public version 3 of general software, licensed to the gnu",
    "word " * 30_000 + "under the mit license",
    "", None, " \t.", "under the mit", "UNDER THE MIT LICENSE",
]


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in lic.PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(found)


def test_phrases_and_notices(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in lic.find_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        phrases = sorted((x["word"], x["label"]) for x in rows[i]["licenses"] if x["phrase"])
        assert (rows[i]["n_words"], phrases) == places(text)
    labels = [{x["label"] for x in rows[i]["licenses"]} for i in range(len(TEXTS))]
    assert labels == [{"mit"}, {"apache-2"}, {"cc-by-nc"}, {"gpl-3"}, {"bsd"}, set(), set(), {"mit"}, set(), set(), set(), set(), {"mit"}]


def test_every_notice_is_found_in_another_text(spark):
    texts = [(n.label, f"Intro words here. {n.text.upper()}. More words follow.") for n in lic.NOTICES]
    for row in lic.find_licenses(spark.createDataFrame(texts, "label string, text string")).collect():
        assert row["label"] in {x["label"] for x in row["licenses"]} and all(0 < x["score"] <= 1 for x in row["licenses"])


def test_odd_documents(odd_docs, no_docs):
    assert lic.find_licenses(odd_docs).count() == odd_docs.count()
    assert lic.find_licenses(no_docs).count() == 0
