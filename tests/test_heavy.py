import datetime as dt
import random
from collections import Counter

from cartograph.session import scratch_folder
from cartograph.streaming.heavy import TopTags


def test_counts_stay_within_bounds_in_little_room(spark):
    """Made-up posts: few tags are common, most occur once. A batch that comes again isn't added again."""
    rng = random.Random(8)
    tags, true = TopTags(scratch_folder(spark, "top-tags"), size=50), Counter()
    for batch in range(4):
        texts = [" ".join(f"#t{int(rng.paretovariate(0.6)) % 5000}" for _ in range(5)) for _ in range(300)]
        true.update(t for text in texts for t in text.split())
        posts = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), text) for i, text in enumerate(texts)], "post_id long, created_at timestamp, text string")
        for _ in range(2):
            TopTags.process(tags, posts, batch)
        assert tags.summary(spark).count() <= 50
    bound = sum(true.values()) / 50
    kept = {r.tag: r.mentions for r in tags.summary(spark).collect()}
    assert all(0 <= true[t] - n <= bound for t, n in kept.items())
    assert all(n <= bound for t, n in true.items() if t not in kept)
    top = tags.top(spark, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and top[0].tag == true.most_common(1)[0][0]
