from tidewater.llm import decontaminate

# Invented benchmark questions.
ITEMS = {
    1: "A train leaves the station with Anna at 9 and travels 120 km before Anna gets off. How many km does it travel per hour?",
    2: "What is the capital of the oldest republic that still exists in the world today?",
    3: "Short one",
    4: "",
    5: None,
    6: "What is the capital of the oldest republic that still exists in the world today?",
}
FILLER = "some words that nobody asked about come before it and go on for a while. "


def found(spark, texts, items=ITEMS, **options):
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, size int, hash string")
    items = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items, **options).collect()}


def test_copies_and_new_parameters(spark):
    renamed = ITEMS[1].replace("Anna", "Boris").replace("120", "75").replace("at 9", "at 11").replace("km", "miles")
    assert found(spark, [
        FILLER + ITEMS[1] + " " + FILLER,
        FILLER + renamed,
        FILLER + ITEMS[1].replace("Anna", "Boris", 1),           # one name becomes two
        (FILLER + ITEMS[2]).upper().replace(" ", "\n"),
        " ".join(ITEMS[2].split()[:9]),                           # only half of it
        "a short one, perhaps", FILLER * 3000, "", None, "one",
        FILLER + ITEMS[1], FILLER + ITEMS[1],
    ], similarity=0.8) == {(0, 1), (1, 1), (3, 2), (3, 6), (5, 3), (10, 1), (11, 1)}


def test_windows_without_a_template_need_the_same_words(spark):
    items = {1: "42", 2: "What is 7?", 3: "11 12 13 14 15 16", 4: "Ask Anna Smith"}
    assert found(spark, [
        FILLER + "It cost 43 at 5pm.", FILLER + "So it was 42.", "what is 5", "And what IS 7", "21 22 23 24 25 26",
        "See 11, 12, 13, 14, 15, 16", "ask Boris Smith", "ask anna smith",
    ], items) == {(1, 1), (3, 2), (5, 3), (7, 4)}


def test_values_that_differ_cost_only_their_windows(spark):
    plain = "and then they all went home to rest because it had been a long and rather tiring day for everyone there"
    items = {1: "3 apples and 5 pears", 2: "2 dogs and 2 cats", 3: f"we saw Anna near the old mill with Anna {plain} {plain}",
             4: "we saw Anna and then Carl near the mill"}
    assert found(spark, [
        "4 apples and 4 pears", "3 dogs and 5 cats", items[3].replace("Anna", "Boris", 1),
        "we saw Boris near the old mill with Anna and then", "we saw Boris and then Boris near the mill",
    ], items) == {(0, 1), (1, 2), (2, 3), (4, 4)}


def test_large_benchmarks_are_not_broadcast(spark, monkeypatch):
    texts = [FILLER + i for i in ITEMS.values() if i]
    whole = found(spark, texts)
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 7)
    assert found(spark, texts) == whole and len(whole) == 6


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[1])], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.find_items(docs.limit(0), items).count() == 0
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0
