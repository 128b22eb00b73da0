"""Text operators against brute force, exact round trips and planted cases.

All texts, names and numbers here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import (chat_format, components, domain_mixing, language_codes, line_quality,
                            near_duplicates, personal_data, quality_votes, site_templates,
                            template_leaks, token_counts)

SCHEMA = "doc_id long, text string, lang string, measured string"
ODD = [(None, None, None, None), (1, "", None, "x"), (2, " \n\t", "en", "x"), (2, " \n\t", "en", "x"),
       (3, "word", "en", None), (4, "é ü 漢字 \u0085", None, "x")]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "en", "dos", "ra", "vi", "sun", "pel"]
    told = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(told))


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema).repartition(3)


def keyed_rows(df, *columns):
    return {row[0]: row[1] if len(columns) == 2 else tuple(row)[1:] for row in df.select(*columns).collect()}


def test_quality_votes(spark):
    good = [(100 + i, prose(i), "en", "x") for i in range(60)]
    bad = [(200 + i, prose(300 + i).replace(" ", "$$$ "), "en", "x") for i in range(6)]
    judged = quality_votes.judge(table(spark, ODD + good + bad))
    kept = {r.doc_id for r in judged.collect() if r.quality.kept}
    assert kept == {g[0] for g in good}
    assert quality_votes.keep_good(table(spark, ODD + good)).columns == ["doc_id", "text", "lang", "measured"]
    assert quality_votes.keep_good(table(spark, [])).count() == 0


def test_several_good_votes_outweigh_a_bad_one_but_not_an_extreme_one(spark):
    good = [(100 + i, prose(i), "en", "x") for i in range(60)]
    lines = [prose(70 + i, 10) for i in range(8)]
    again = ["ka lo"] * 5
    shouted = [line.upper() + " ##" for line in lines[:6]] + lines[6:]
    odd = [(1, prose(80) + " #" * 15, "en", "x"), (2, prose(81).replace(" ", "# "), "en", "x"),
           (3, "\n".join(lines + again), "en", "x"), (4, "\n".join(shouted + again), "en", "x")]
    judged = keyed_rows(quality_votes.judge(table(spark, good + odd)), "doc_id", "quality.kept")
    assert all(judged[g[0]] for g in good)
    assert [judged[i] for i in (1, 2, 3, 4)] == [True, False, True, False]


def test_counts_equal_plain_ones():
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices(["a", "é ", " ", "\n", "#", "<", "\u00a0", "b c\n", "\t"], k=rng.randint(0, 40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality_votes.measure(text)[:4] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))


def test_repeated_window_words():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_votes.repeated_window_words(words) == len(covered)


def test_base_spans_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["@", ".", ".com", "a", "b-", "_", "1", "22", "4111 1111 1111 1111", "+1", "+", "(", ") ", "-",
              " ", "x", "255.", "0", "é", "49", "\n"]
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    size = lambda m: sum(c in "0123456789" for c in m[0])
    checks = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
              (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
              (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= size(m) <= 19 and luhn(re.sub("[ -]", "", m[0]))),
              (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= size(m) <= 15)]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 20)))
        expected = sorted((m.start(), k, m.end()) for k, (pattern, right) in enumerate(checks)
                          for m in re.finditer(pattern, text) if right(m))
        assert personal_data.find_spans(text)[0] == expected, text


def test_secrets_are_found_and_checksums_are_not(spark):
    # All keys and passwords here are made up for the test.
    rng = random.Random(9)
    run = lambda size, letters="0123456789abcdef": "".join(rng.choices(letters, k=size))
    secret = [f'{prose(i, 9)} {cue}{run(32)}" {prose(i, 5)}' for i in range(10)
              for cue in ('token = "', 'api_key: "', 'Das Passwort ist "', 'SECRET="')]
    harmless = [f"{prose(i, 9)} {cue}{prose(i, 5)}" for i in range(10) for cue in (
        f"sha256: {run(64)} ", f"commit {run(40)} ", "chapter-12-of-the-long-book ", f"{run(20, '123')} ")]
    docs = table(spark, ODD + [(100 + i, t, "en", "x") for i, t in enumerate(secret + harmless)])
    found = keyed_rows(personal_data.find_personal_data(docs), "doc_id", "personal")
    for i, text in enumerate(secret):
        start = text.index('"') + 1
        assert ("secret", start, start + 32) in [tuple(s)[:3] for s in found[100 + i]]
    assert not any(s.kind == "secret" for i in range(len(harmless)) for s in found[100 + len(secret) + i])
    redacted = keyed_rows(personal_data.redact_personal_data(docs), "doc_id", "text")
    assert redacted[100] == re.sub("[0-9a-f]{32}", "<SECRET>", secret[0])
    assert personal_data.find_personal_data(table(spark, [])).count() == 0


def test_personal_data_by_weak_supervision(spark):
    rows = [(10 + i, f"please call phone 555-010-{1000 + i} now", "en", "x") for i in range(20)]
    rows += [(50 + i, f"see ISBN 555-010-{1000 + i} and 2024-01-02 here", "en", "x") for i in range(20)]
    rows += [(99, "mail bob@example.com or Mr. Peter Miller", "en", "x")]
    text = keyed_rows(personal_data.redact_personal_data(table(spark, ODD + rows)), "doc_id", "text")
    assert text[10] == "please call phone <NUMBER> now"
    assert text[50] == rows[20][1]
    assert text[99] == "mail <EMAIL> or Mr. <NAME>"
    assert text[None] is None and text[1] == ""


def test_names_without_a_title():
    texts = {"Hello, my name is Maria Garcia and": "Hello, my name is <NAME> and", "Dear Customer, hi": None,
             "my name is Zelda.": "my name is <NAME>.", "we met Thomas Becker there": "we met <NAME> there",
             "Ask for Mr. Peter Miller": "Ask for Mr. <NAME>", "from New York by Monday": None,
             "Marketing in Annapolis": None, "Ich heiße Jörg Braun": "Ich heiße <NAME>"}
    counts = Counter(span[3] for text in texts for span in personal_data.find_spans(text)[1])
    accepted = personal_data.train(counts)
    assert {text: personal_data.redact(text, accepted) for text in texts} == {
        text: wanted or text for text, wanted in texts.items()}


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    characters = [*map(chr, range(0x600)), *" \n\t 　'sdmlvtre!.09" * 30, "<|endoftext|>", "漢", "\U0001f600"]
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 30))) for _ in range(2000)]
    counted = token_counts.with_token_counts(
        table(spark, ODD + [(i + 10, t, None, None) for i, t in enumerate(texts)]), path)
    for row in counted.collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(300)] + [(1000, i) for i in range(1001, 1200)]
    edges += [(i, i + 1) for i in range(2000, 2060)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    expected = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in expected:
        before = dict(expected)
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
        if before == expected:
            break
    assert found == expected


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = [t for _, t, *_ in ODD]
    for group in range(25):
        words = prose(group, rng.choice([3, 6, 9, 20, 60, 150])).split()
        for _ in range(rng.choice([1, 2, 5, 12])):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                changed[rng.randrange(len(changed))] = rng.choice(["new", "other", "WORD"])
            texts.append(" ".join(changed))
    texts += [texts[-1].upper(), prose(0, 150) + " " + prose(1, 150)]

    def shingles(text):
        words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        before = list(parent)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
        if before == parent:
            break
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    groups = near_duplicates.NearDuplicates(docs).membership()
    names = groups.where("group is not null").groupBy("group").agg(F.min("id").alias("name"))
    found = keyed_rows(groups.join(names, "group", "left").select(
        "id", "size", F.coalesce("name", "id").alias("name")), "id", "size", "name")
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(parent))


def test_one_of_repeated_rows_stays(spark):
    rows = ODD + [(7, prose(7), "en", "x")] * 3 + [(None, prose(7), "en", "x"), (None, prose(8), "de", "x")]
    kept = near_duplicates.keep_one_of_each(table(spark, rows))
    assert sorted(r.text for r in kept.collect() if r.text and len(r.text) > 50) == sorted([prose(7), prose(8)])
    assert kept.count() == 2 + len(ODD)
    assert near_duplicates.keep_one_of_each(table(spark, [])).count() == 0


def test_leaks_with_changed_values(spark):
    item = "Tom has 12 apples and gives 5 apples to Anna how many of the 12 apples are left"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id int, text string")
    changed = item.replace("12", "30").replace("5 ", "7 ")
    docs = table(spark, ODD + [(10, f"{prose(1)} {item}. {prose(2)}", "en", "x"), (11, changed, "en", "x"),
                               (12, changed.replace("the 30", "the 31"), "en", "x"), (13, prose(3), "en", "x")])
    leaks = template_leaks.find_leaks(docs, benchmark)
    found = keyed_rows(docs.withColumn("key", template_leaks.text_key(F.col("text"))).join(leaks, "key"),
                       "doc_id", "changed")
    assert found == {10: False, 11: True}
    kept = template_leaks.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(ODD) + 2


@pytest.mark.parametrize("length", [8, 11, 15, 16])
def test_edited_and_half_copied_items_leak_at_every_place(spark, length):
    item = [f"{w}x" for w in prose(40, length).replace(".", "").split()]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    middle = length // 2
    copies = [item[:k] + ["changed"] + item[k + 1:] for k in (middle - 1, middle)]
    half = max(5, (length + 1) // 2)
    copies += [item[:half], item[-half:]]
    texts = [" ".join(prose(50, before).split() + copy + prose(51, 30).split())
             for copy in copies for before in range(20, 24)]
    leaks = template_leaks.find_leaks(table(spark, [(i, t, "en", "x") for i, t in enumerate(texts)]), benchmark)
    assert leaks.count() == len(texts) == 16


def test_short_items_leak_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "What is 3.5 + 4 ?"), (3, " ?"), (4, None)],
                                      "item_id int, text string")
    texts = [f"{prose(1)} \"Who wrote\nHamlet\", {prose(2)}", "who wrote Macbeth", "So what is 3.5 + 4?",
             "what is 35 + 4", "what is 3.5 + 5", "who wrote hamlets"]
    docs = table(spark, ODD + [(10 + i, t, "en", "x") for i, t in enumerate(texts)])
    leaks = template_leaks.find_leaks(docs, benchmark)
    found = keyed_rows(docs.withColumn("key", template_leaks.text_key(F.col("text"))).join(leaks, "key"),
                       "doc_id", "item")
    assert found == {10: 1, 12: 2}


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<s>", r"<\s> <\\/s>", "<image>", "a<", None, "", "x\n\ny"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us<t>er", t) for i, t in enumerate(texts)],
                                  "conv_id int, turn int, role string, text string")
    row = chat_format.format_conversations(turns).select(
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).first()
    assert [t.text for t in row.turns] == [t or "" for t in texts]
    assert row.turns[0].role == "us<t>er"
    assert row.loss == "".join(t or "" for t in texts[1::2])


def test_chat_attachments(spark):
    parts = [("text", "look <image>", None, None), ("image", None, "cat.png", 2), ("text", "s>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)],
                                  f"id int, turn int, role string, parts {chat_format.PARTS_TYPE}")
    row = chat_format.format_conversations(turns, "id", parts=F.col("parts")).first()
    assert row.formatted == "<s>user<t>look <\\image>\n<image>\ns></s>"
    assert [tuple(a) for a in row.attachments] == [("image", "cat.png", 1152)] and row.expanded_tokens == 1152


def test_site_templates(spark):
    menu = '<div><div><a href="/">Start</a></div><div>All rights reserved</div></div>'
    page = '<html><body>{0}<div><p>{1} &amp; more<p>second {2}</div><div class="comments">nice</div><script>"</p>"</script>'
    rows = [(i, f"https://a.example/{i}", page.format(menu, prose(i, 50), i)) for i in range(8)]
    rows += [(90, None, None), (91, "https://b.example/", page.format(menu, "alone", 1)), (92, "x", "cut <p off")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = keyed_rows(site_templates.extract_main_text(pages), "page_id", "text")
    assert text[3] == f"{prose(3, 50)} & more\n\nsecond 3" and text[90] == "" and text[92] == "cut"
    assert text[91].startswith("Start")


def test_notices_on_few_pages_of_a_large_site_go(spark):
    notice = "<div>Closed on Monday</div>"
    rows = [(i, f"https://a.example/{i}", f"<body>{notice if i < 3 else ''}<p>{prose(i, 50)}</p></body>")
            for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = keyed_rows(site_templates.extract_main_text(pages), "page_id", "text")
    assert text == {i: prose(i, 50) for i in range(60)}


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "no-sidebar"])
@pytest.mark.parametrize("story", ["<article><p>{}</p></article>", "<main><p>{}</p></main>", "<p>{}</p>"])
def test_wrappers_named_after_a_sidebar_keep_the_story(wrapper, story):
    links = "".join(f"<li><a>link {i}</a></li>" for i in range(60))
    cards = '<div class="related"><article>Another story</article></div>' if "article" in story else ""
    page = f'<body><div class="{wrapper}">{story.format(prose(1))}<div class="sidebar"><ul>{links}</ul></div>{cards}</div>'
    assert site_templates.Page(page).text() == prose(1)


def test_story_beside_article_cards_stays():
    page = f"<body><div><p>{prose(1)}</p><p>The end</p></div><article>Another story</article></body>"
    assert site_templates.Page(page).text() == f"{prose(1)}\n\nThe end\n\nAnother story"


def test_adverts_longer_than_the_article_go():
    page = f'<body><div class="ad">{prose(1, 12)}</div><article><p>Short news</p></article></body>'
    assert site_templates.Page(page).text() == "Short news"


LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def _in_language(code: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS[code], k=4)) for _ in range(40))


def test_languages(spark):
    rows = [(i, _in_language(code, i), code, "x") for i in range(90) for code in [list(LETTERS)[i % 3]]]
    docs = table(spark, ODD + rows)
    model = language_codes.fit_languages(docs.where("doc_id < 60 and doc_id >= 10"))
    found = keyed_rows(language_codes.predict_language(docs, model).where("doc_id >= 60 or doc_id is null").select(
        "doc_id", "language.lang"), "doc_id", "lang")
    assert all(found[i] == code for i, _, code, _ in rows[60:]) and found[None] == "und"
    empty = language_codes.fit_languages(table(spark, []))
    assert {r.language.lang for r in language_codes.predict_language(docs, empty).collect()} == {"und"}


@pytest.mark.parametrize("count", [1, 2, 4, 9, 40])
def test_codewords_differ(count):
    code = language_codes.codewords(count)
    assert len({tuple(c) for c in code.tolist()}) == count


def test_line_marginals_equal_enumeration():
    own, same = np.array([[0.3, -1.2, 0.8, 2.0]]), 0.7
    labels = np.array([[i >> k & 1 for k in range(4)] for i in range(16)])
    weight = np.exp(labels @ own[0] + same * (labels[:, 1:] == labels[:, :-1]).sum(1))
    odds, agree = line_quality.marginals(own, np.array([4]), same)
    assert np.allclose(1 / (1 + np.exp(-odds[0])), weight @ labels / weight.sum())
    assert np.allclose(agree[0], weight @ (labels[:, 1:] == labels[:, :-1]) / weight.sum())


def test_line_quality_on_held_out_texts(spark):
    junk = lambda i: prose(i).upper().replace(" ", "!! ")
    rows = [(i, prose(i) if i % 2 else junk(i), "en", "x") for i in range(10, 130)]
    docs = table(spark, ODD + rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 90)] + [(None, 1), (500, None)],
                                   "doc_id long, quality int")
    scores = keyed_rows(line_quality.score_quality(docs, line_quality.fit_field(docs, labels)), "doc_id", "score")
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(90, 130))
    assert all(0 <= s <= 1 for s in scores.values())
    assert line_quality.score_quality(docs, line_quality.fit_field(docs, labels.limit(0))).count() == docs.count()


def test_mixing_meets_targets(spark):
    rows = [(i, _in_language(code, i), code if i % 2 else None, "x") for i in range(10, 200)
            for code in ["aa" if i % 5 else "bb"]]
    mixed = domain_mixing.mix_languages(table(spark, ODD + rows), {"aa": 0.5, "bb": 0.5})
    mass = {"aa": 0.0, "bb": 0.0}
    for r in mixed.collect():
        assert r.mixing.rate >= 0 and r.mixing.copies >= 0
        if r.doc_id and r.doc_id >= 10:
            mass["aa" if r.doc_id % 5 else "bb"] += r.mixing.rate * r.mixing.tokens
    assert abs(mass["aa"] / sum(mass.values()) - 0.5) < 0.05
    assert domain_mixing.mix_languages(table(spark, [])).count() == 0


def test_mixing_meets_source_targets_too(spark):
    rows = [(i, _in_language("aa" if i % 5 else "bb", i), "aa" if i % 5 else "bb", "web" if i % 3 else "books")
            for i in range(10, 190)]
    docs = table(spark, rows).withColumnRenamed("measured", "source")
    mixed = domain_mixing.mix_languages(docs, {"aa": 0.5, "bb": 0.5}, source_weights={"books": 0.6}).collect()
    mass = lambda rows: sum(r.mixing.rate * r.mixing.tokens for r in rows)
    assert abs(mass(r for r in mixed if r.source == "books") / mass(mixed) - 0.6) < 0.05
    assert abs(mass(r for r in mixed if r.lang == "aa") / mass(mixed) - 0.5) < 0.05
    assert all(len(r.mixing.domains) == 2 for r in mixed)
