from cartograph.llm.quotations import build_conversations

SCHEMA = "message_id long, text string, depth string"
# Made-up messages.
FIRST = "Does anybody know a good place\nto repair old wooden boats near here?"
SECOND = "> Does anybody know a good place\n> to repair old wooden boats near here?\nTry the yard behind the mill."
THIRD = ">> Does anybody know a good place\n>> to repair old wooden boats near here?\n> Try the YARD behind the mill\nThanks, I will!"
BETWEEN = "> Does anybody know a good place\nWhere is here?\n> to repair old wooden boats near here?\nAnd how old?"
SHORTENED = "  >to repair old wooden boats near here?\r\nYes: mine."


def test_threads_come_together_without_quotes(spark):
    messages = [(10, FIRST), (20, SECOND), (30, THIRD), (40, BETWEEN), (50, SHORTENED), (60, "> never sent\nWhat?"), (70, None), (80, ""), (90, FIRST), (95, "> Thanks, I will!\nGood luck.")]
    table = spark.createDataFrame([(i, t, "x") for i, t in messages] + [(None, FIRST, "x")], SCHEMA)
    rows = {r.message_id: r for r in build_conversations(table).collect()}
    links = {i: (r.reply_to, r.conversation_id, r.depth) for i, r in rows.items()}
    assert links == {10: (None, 10, 0), 20: (10, 10, 1), 30: (20, 10, 2), 40: (10, 10, 1), 50: (10, 10, 1), 60: (None, 60, 0), 70: (None, 70, 0), 80: (None, 80, 0), 90: (None, 90, 0), 95: (30, 10, 3)}
    assert rows[40].text == "Where is here?\nAnd how old?" and rows[70].text == "" and rows[30].text == "Thanks, I will!"


def test_equal_texts_are_told_apart_by_what_they_quote(spark):
    messages = [(1, "Is the blue one free?"), (2, "> Is the blue one free?\nYes."), (3, "Is the red one free?"), (4, "> Is the red one free?\nYes."), (5, ">> Is the red one free?\n> Yes.\nI take it.")]
    rows = build_conversations(spark.createDataFrame([(*m, None) for m in messages], SCHEMA)).collect()
    assert {r.message_id: r.conversation_id for r in rows} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, "Hello there, all of you", None), (1, "Hello there, all of you", None), (2, "> Hello there, all of you\nHi", None)], SCHEMA)
    assert sorted((r.message_id, r.conversation_id) for r in build_conversations(table).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert build_conversations(table.limit(0)).count() == 0


def test_copied_conversations_stay_apart(spark):
    # Made-up turns: every conversation opens alike, and some are copies of each other.
    turns = ["Hi", "> Hi\nHello, what is it?", ">> Hi\n> Hello, what is it?\nMy boat leaks."]
    messages = [(10 * thread + i, text, None) for thread in range(1, 40) for i, text in enumerate(turns)]
    rows = build_conversations(spark.createDataFrame(messages, SCHEMA).repartition(5)).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in rows} == {i: (i // 10 * 10, i % 10) for i, _, _ in messages}


def test_deeper_quotes_link_where_nearer_ones_are_not_found(spark):
    # Made-up messages; 3 answers one that is missing, 4 one without words, 5 two of these in a row.
    messages = [(1, "Who has the key?"), (2, "> Who has the key?\nI do."), (3, ">> I do.\n> Lost message.\nFine."), (4, ">> I do.\n> :-)\nGood."), (5, ">>> I do.\n>> :-)\n> ...\nSee you."), (6, "> See you.\n>>>> I do.\nBye.")]
    rows = build_conversations(spark.createDataFrame([(*m, None) for m in messages], SCHEMA)).collect()
    assert {r.message_id: (r.reply_to, r.conversation_id) for r in rows} == {1: (None, 1), 2: (1, 1), 3: (2, 1), 4: (2, 1), 5: (2, 1), 6: (5, 1)}
