"""Copies and re-parameterised forms of benchmark items are found; other texts are not."""

from __future__ import annotations

from toponym.llm import decontamination

ITEMS = [
    (1, "A train leaves Boston at 60 miles per hour and reaches the coast after 3 hours. How far is the coast from Boston?"),
    (2, "If 12 workers build a wall in 5 days then how many days do 4 workers need for the same wall at the same pace?"),
    (3, "too short to find"),
    (4, None),
]
FILLER = "this is some text about nothing in particular that goes on for a while "


def leaks(spark, texts, items=ITEMS):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "item_id")
    found = decontamination.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    return {(r.doc_id, r.item_id): r for r in found}


def test_copies_and_changed_parameters(spark):
    first, second = ITEMS[0][1], ITEMS[1][1]
    changed = first.replace("Boston", "Denver").replace("60 miles", "75 kilometers").replace("3 hours", "4 hours")
    mixed_up = second.replace("12 workers", "9 workers").replace("5 days", "8 days").replace("4 workers", "2 workers")
    texts = [
        FILLER + first + " " + FILLER,
        "x " * 3 + changed,
        first.upper(),
        FILLER * 40,
        None,
        "",
        "one two " + mixed_up + " " + second,
        "A train leaves Boston at noon. " + FILLER,
        f"{FILLER}\n{second}\n" * 3,
    ]
    found = leaks(spark, texts)
    assert set(found) == {(0, 1), (1, 1), (2, 1), (6, 2), (8, 2)}
    assert found[0, 1].changed_slots == 0 and found[0, 1].matched > 0.9
    assert found[1, 1].changed_slots >= 3


def test_inconsistent_slots_are_another_question(spark):
    item = [(1, "take 7 apples and 7 pears and 7 plums and put 7 of them on each of the 7 tables in the room")]
    numbers = iter("1234569")
    other = "".join(next(numbers) if c == "7" else c for c in item[0][1])
    assert set(leaks(spark, [item[0][1], item[0][1].replace("7", "8"), other], item)) == {(0, 1), (1, 1)}


def test_found_at_every_offset(spark):
    texts = ["w " * k + ITEMS[1][1] for k in range(12)]
    assert set(leaks(spark, texts)) == {(k, 2) for k in range(12)}


def test_edited_items_at_every_offset(spark):
    """Made-up words, of which a fifth at most is changed in each place."""
    words = [f"word{chr(97 + k)}" for k in range(20)]
    edits = [(5, 11, 17), (3, 7, 11, 15), (4, 8, 12, 16)]
    texts = ["w " * k + " ".join("other" if n in edit else w for n, w in enumerate(words)) for edit in edits for k in range(5)]
    assert set(leaks(spark, texts, [(1, " ".join(words))])) == {(k, 1) for k in range(15)}
    assert leaks(spark, [" ".join("other" if n % 4 == 0 else w for n, w in enumerate(words))], [(1, " ".join(words))]) == {}


def test_short_items_and_unspaced_scripts(spark):
    items = [(1, "What is the capital of France?"), (2, "Name the largest planet"), (3, "日本の首都はどこですか"), (4, "中国有多少个省份?"), (5, "Define entropy"), (6, "?!")]
    texts = [
        FILLER + items[0][1], FILLER + "What is the capital of Norway? " + FILLER, "What is the size of France?", "so name the largest planet now", "name the largest moon",
        "これは問題です。日本の首都はどこですか。東京です。", "请问中国有多少个省份", "中国有多少个城市", "please, Define entropy", "define energy",
    ]
    assert set(leaks(spark, texts, items)) == {(0, 1), (1, 1), (3, 2), (5, 3), (6, 4), (8, 5)}


def test_numbers_and_single_words_are_no_findings(spark):
    numbers = "3 14 15 92 65 35 89 79 32 38 46"
    items = [(1, numbers), (2, "Paris"), (3, "Anna Berg 1984"), (4, "12 km")]
    texts = [f"the row {numbers} again", "the row 2 71 82 81 82 84 59 4 52 35 36 follows", "We went to Paris in May", "so Otto Lund 1951 came", "it was 15 km long"]
    assert set(leaks(spark, texts, items)) == {(0, 1)}


def test_word_put_in_or_left_out(spark):
    item = "yesterday at noon the old teacher John Smith took the train to New York and met his sister there for lunch"
    texts = [item.replace("took the", "took again the"), item.replace("took ", ""), item.replace("John Smith", "John Paul Smith"), FILLER + item.replace("the train", "the early train")]
    assert set(leaks(spark, texts, [(1, item)])) == {(k, 1) for k in range(4)}


def test_empty_tables_and_repeated_rows(spark):
    assert leaks(spark, []) == {}
    assert leaks(spark, [ITEMS[0][1]], []) == {}
    documents = spark.createDataFrame([(7, ITEMS[0][1])] * 3, "doc_id long, text string")
    assert len(decontamination.find_leaks(documents, spark.createDataFrame(ITEMS * 2, "item_id long, text string")).collect()) == 1
