"""The text operators on small rows made up for the test, odd ones included, against plain Python."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = [f"{a}{b}" for a in ("lor", "ips", "dol", "amet", "con", "sec") for b in ("em", "um", "or", "is", "et", "a", "it")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


COPY, ITEM = prose(1, 120), prose(2, 30)
TEXTS = {1: COPY, 2: COPY, 3: COPY.replace(" ", "\n", 1) + " new", 4: None, 5: "", 6: " \n ", 7: "one", 8: "ONE",
         9: prose(3, 60) + " " + ITEM + ", " + prose(4, 60), 10: "word " * 8000, 11: prose(5, 80) + " " + COPY[100:400],
         12: "mail me.7@mail.example.com or +1 (555) 555-0100, card 4111111111111111 é 10.0.0.1 " + prose(6, 40)}


@pytest.fixture(scope="module")
def docs(spark):
    """Has columns that share names with what the operators add."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i != 5 else None, len(t or ""), i, "x") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n int, row string")


@pytest.fixture(scope="module")
def stored(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_token_counts_equal_those_of_the_library(spark, docs):
    import sentencepiece

    from reelhouse.llm.token_counts import count_tokens
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in TEXTS.items()}
    assert {r[0]: (r[1], r[2]) for r in count_tokens(spark, docs, MODEL).collect()} == want
    assert count_tokens(spark, docs.limit(0), MODEL).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs):
    from reelhouse.llm.near_duplicates import near_duplicate_groups
    sets = {i: (lambda w: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())((t or "").lower().split())
            for i, t in TEXTS.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(spark, docs, size=4, percent=85).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_of_long_texts(spark):
    """Sets whose sketches have different lengths, on both sides of the least similarity."""
    from reelhouse.llm.near_duplicates import near_duplicate_groups
    words = [f"w{i}" for i in range(1200)]
    texts = [(i, " ".join(words[:n])) for i, n in enumerate((1003, 1179, 1180))]  # 1000, 1176 and 1177 shingles
    for other, component in ((1, 0), (2, 2)):
        pair = spark.createDataFrame([texts[0], texts[other]], "doc_id long, text string")
        found = near_duplicate_groups(spark, pair, size=4, percent=85).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, other: component}


def test_near_duplicates_that_differ_from_the_head_of_their_group(spark):
    """Three texts with the same rare beginning and nothing rare after it: the last two are similar, the first is like neither."""
    from reelhouse.llm.near_duplicates import near_duplicate_groups
    start = [f"a{i}" for i in range(60)]
    ends = [[f"x{i}" for i in range(12)], [f"y{i}" for i in range(12)], [f"y{i}" for i in range(11)] + ["z"]]
    texts = [start + end for end in ends]
    for k, end in enumerate(ends):  # other texts make the ends common
        texts += [start[-3:] + end + [f"b{k}_{i}" for i in range(90)]] * 4
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark, docs, size=4, percent=85).collect()}
    assert found == {0: 0, 1: 1, 2: 1} | {i: 3 + (i - 3) // 4 * 4 for i in range(3, 15)}


def test_repeated_bytes_equal_brute_force(spark, stored):
    from reelhouse.llm.substring_dedup import remove_repeated_bytes
    seen, want = set(), {}
    for i in sorted(TEXTS):
        data = (TEXTS[i] or "").encode()
        own = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {q for p, string in enumerate(own) if string in seen for q in range(p, p + 50)}
        seen.update(own)
        want[i] = (len(data), len(gone), hashlib.sha256(bytes(x for q, x in enumerate(data) if q not in gone)).hexdigest())
    found = remove_repeated_bytes(spark, spark.read.parquet(f"{stored}/documents.parquet")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found} == want


def test_repeated_bytes_of_overlapping_passages(spark, tmp_path):
    """Documents cut at any byte from the same few passages, some of one repeated character, with equal and missing ids."""
    from reelhouse.llm.substring_dedup import remove_repeated_bytes
    draw = random.Random(8)
    passages = [prose(s, 60) for s in range(20, 26)] + ["é" * 300, "ab" * 200]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(draw.randint(1, 4)):
            passage = draw.choice(passages)
            at = draw.randrange(len(passage))
            parts.append(passage[at:at + draw.randint(1, 200)])
        rows.append((None if i % 40 == 7 else i // 2 if i % 10 == 0 else i, draw.choice(["", "|", str(i)]).join(parts)))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    first, want = {}, []
    for i, text in rows:
        data = text.encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], 2**63 - 1), 2**63 - 1 if i is None else i)
    for i, text in rows:
        data = text.encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < (2**63 - 1 if i is None else i) for q in range(p, p + 50)}
        spans = sum(q - 1 not in gone for q in gone)
        want.append((i, len(data), len(gone), spans, hashlib.sha256(bytes(x for q, x in enumerate(data) if q not in gone)).hexdigest()))
    found = [tuple(r) for r in remove_repeated_bytes(spark, spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_repeated_passages_go_and_spans_lead_back(spark, stored):
    from reelhouse.llm.line_dedup import remove_repeated_passages
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark, spark.read.parquet(f"{stored}/documents.parquet")).collect()}
    assert found[1]["text"] == COPY and found[2]["text"] == "" and found[4]["text"] is None
    for i, row in found.items():
        left, at = "", 0
        for start, end in row["removed"]:
            left, at = left + TEXTS[i][at:start], end
        assert (row["text"] or "") == left + (TEXTS[i] or "")[at:]


def without_repeats(spark, folder, texts):
    from reelhouse.llm.line_dedup import remove_repeated_passages
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = remove_repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])]


def test_short_repeated_lines_and_sentences_go(spark, tmp_path):
    """Licence lines and single sentences go, a phrase of two words inside another line stays."""
    first = "Free to copy.\nNo warranty. None.\nThe cat sat on the mat. Of course.\n"
    second = "Own words here.\nFREE to copy!\nNo warranty. None.\nWell then. The cat sat on the mat. Of course. It did.\n"
    assert without_repeats(spark, tmp_path, [first, second]) == [first, "Own words here.\nWell then. Of course. It did.\n"]


def test_repeated_passages_inside_long_sentences_go(spark, tmp_path):
    """A passage between other words, without any sentence mark, goes but for its edges; so do words said over and over."""
    passage = " ".join(f"p{i}" for i in range(200))
    own = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcd"]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", "so it goes " * 300]
    first, second, third = without_repeats(spark, tmp_path, texts)
    assert first == texts[0] and len(third.split()) < 150
    assert set((own[2] + " " + own[3]).split()) <= set(second.split()) and len(second.split()) < 80 + 50


def test_benchmark_items_are_found(spark, stored):
    from reelhouse.llm.decontaminate import find_benchmark_items
    read = spark.read.parquet
    found = find_benchmark_items(spark, read(f"{stored}/documents.parquet"), read(f"{stored}/benchmark.parquet")).collect()
    assert [(r["doc_id"], r["item_id"], r["similarity"], r["first_word"]) for r in found] == [(9, 1, 1.0, 60)]


def test_benchmark_items_with_a_changed_word_are_found(spark):
    """One other word in the middle leaves 41 of 51 shingles in common."""
    from reelhouse.llm.decontaminate import find_benchmark_items
    items = [[f"i{i}w{k}" for k in range(50)] for i in range(400)]
    docs = [(i, " ".join(["before"] * 3 + words[:25] + ["other"] + words[26:])) for i, words in enumerate(items)]
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)]
    found = find_benchmark_items(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(400)}


def test_personal_data_spans(spark, docs):
    from reelhouse.llm.personal_data import base_spans, find_personal_data, find_spans, redact_personal_data
    assert [kind for kind, _, _ in base_spans(TEXTS[12])] == ["email", "ip", "card", "phone"]
    assert find_spans("id 4111111111111112", {"shape " + "9" * 16: "card"}) == ([], [("card", 3, 19)])
    row = find_personal_data(spark, docs, {}).where("doc_id = 12").first()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    text = redact_personal_data(spark, docs, {}).where("doc_id = 12").first()["text"]
    assert text.startswith("mail <email> or <phone>, card <card> é <ip> ")


def test_phone_numbers_without_a_plus_are_learned(spark):
    """All numbers are made up for the test. Those after 'tel' teach how others look, which then stand after another word."""
    from reelhouse.llm.personal_data import find_spans, learn_patterns
    texts = [f"tel +49 171 55501{i}" for i in range(10, 40)] + [f"tel 0171-55502{i}" for i in range(10, 20)]
    texts += [f"{word} 0171-5550300" for word in ("mobil", "call")] + [f"total 55503{i}00" for i in range(10, 40)]
    learned = learn_patterns(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for text, number in (("my tel: (0171) 555 01 23, thanks", "(0171) 555 01 23"), ("reach 0171-5550999", "0171-5550999")):
        at = text.index(number)
        assert find_spans(text, learned) == ([], [("phone", at, at + len(number))])
    assert find_spans("total 55509900", learned) == ([], [])


def test_url_rules(spark):
    from reelhouse.llm.url_filter import UrlRule, judge_urls
    rules = [UrlRule("net", "/", "block"), UrlRule("a.net", "/en/", "allow")]
    urls = {"http://x.A.net/en/1?q": "a.net/en/", "https://a.net/de#x": "net/", "http://a.net": None, "a.net/en/": None, None: None,
            "http://xa.net/en/": "net/", "http://net.org/": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    assert {r["page_id"]: r["rule"] for r in judge_urls(spark, pages, rules).collect()} == dict(enumerate(urls.values()))


@pytest.mark.parametrize("weights", [{"a": 1, "b": 2, "c": 7}, {"a": 1}, {"a": 5, "b": 5, "c": 1, "d": 13}])
def test_schedule_stays_within_one_block(weights):
    from reelhouse.llm.mixing import fair_period
    slots, length = fair_period(weights), sum(weights.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(length))
    for source, own in slots.items():
        assert all(abs(sum(s < t for s in own) - t * weights[source] / length) < 1 for t in range(length + 1))


def test_toxicity_learns_from_labels(spark):
    from reelhouse.llm.toxicity import learn_and_score
    texts = [(i, prose(i, 40) + (" y0u scоundrel scoundrels" if i % 2 else "")) for i in range(200)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    rows = learn_and_score(spark, spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()
    assert {r["doc_id"]: r["predicted"] for r in rows} == {i: i % 2 if i < 200 else 0 for i, _ in texts}


def test_harmless_phrases_and_short_words(spark):
    """All words are made up for the test: 'grobnar' and 'zug' are insults, but a 'grobnar bridge' is a kind of bridge."""
    from reelhouse.llm.toxicity import learn_and_score
    said = {0: " a grobnar bridge over", 1: " you grobnar you", 2: " such a zug here", 3: " zugzug"}
    texts = [(i, prose(i, 40) + said[i % 4] + " " + prose(-i, 5)) for i in range(400)]
    labels = [(i, int(i % 4 in (1, 2))) for i in range(400)]
    rows = learn_and_score(spark, spark.createDataFrame(texts, "doc_id long, text string"),
                           spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert {r["doc_id"]: r["predicted"] for r in rows} == dict(labels)


def test_pipeline_keeps_clean_documents(spark, stored):
    import corpus_pipeline
    rows = corpus_pipeline.run(spark, stored).select("doc_id", "text", "mix_slot").collect()
    kept = {r["doc_id"] for r in rows}
    assert 1 in kept and not kept & {2, 4, 5, 6, 7, 8, 9, 10}
    assert 12 not in kept or "<email>" in next(r["text"] for r in rows if r["doc_id"] == 12)
    assert corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{stored}/documents.parquet").where(F.lit(False)), stored).count() == 0
