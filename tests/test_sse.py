"""Feed capture decoding and relay selection."""

from tests.brute_force import decode_frames
from wikipulse.operators import feed

# A made-up capture: comment, message, error, empty message, malformed message,
# a message split over two data lines and a frame cut off at the end.
BODY = (
    ":ok\n\n"
    "event: message\ndata: {\"meta\":{\"id\":\"1\"},\"type\":\"edit\",\"title\":\"A\"}\n\n"
    "event: error\ndata: upstream unavailable\n\n"
    "event: message\ndata:\n\n"
    "event: message\ndata: {bad\n\n"
    "event: message\nid: [{\"offset\": 7}]\ndata: {\"type\":\"edit\",\ndata:  \"title\":\"B\"}\n\n"
    "data\nevent\n\n\n\n"
    "event: message\ndata: {\"type\":\"ed"
)


def test_frames_match_rules(spark):
    captures = spark.createDataFrame([("/c/1.sse", None, BODY)], "capture_file string, received_at timestamp, body string")
    got = [(r.frame_no, r.event, r.event_id, r.data)
           for r in feed.decode_frames(captures).orderBy("frame_no").collect()]
    assert got == decode_frames(BODY)


def test_relay_and_errors(spark):
    captures = spark.createDataFrame([("/c/1.sse", None, BODY)], "capture_file string, received_at timestamp, body string")
    frames = feed.decode_frames(captures)
    relayed = [(r.frame_no, r.value) for r in feed.relayed_events(frames).orderBy("frame_no").collect()]
    assert relayed == [(2, '{"meta":{"id":"1"},"type":"edit","title":"A"}'),
                       (6, '{"type":"edit",\n "title":"B"}')]
    errors = [(r.frame_no, r.data) for r in feed.error_frames(frames).collect()]
    assert errors == [(3, "upstream unavailable")]
    kinds = {r.frame_no: r.kind for r in feed.classify_frames(frames).collect()}
    assert kinds[5] == "reject" and kinds[8] == "reject" and kinds[4] == "ignore"


def test_capture_health_counts(spark):
    from tests.brute_force import json_object
    captures = spark.createDataFrame([("/c/1.sse", None, BODY), ("/c/2.sse", None, ":ok\n\n")],
                                     "capture_file string, received_at timestamp, body string")
    rows = {r.capture_file: r for r in feed.capture_health(captures).collect()}
    frames = decode_frames(BODY)
    is_message = [f for f in frames if f[1] in (None, "message") and f[3]]
    assert rows["/c/1.sse"].frames == len(frames)
    assert rows["/c/1.sse"].relayed == sum(json_object(f[3]) is not None for f in is_message)
    assert rows["/c/1.sse"].rejected == sum(json_object(f[3]) is None for f in is_message)
    assert rows["/c/1.sse"].errors == 1
    assert rows["/c/1.sse"].comment_only == sum(f[1:] == (None, None, None) for f in frames)
    assert rows["/c/1.sse"].cut_off is True and rows["/c/2.sse"].cut_off is False
    assert rows["/c/2.sse"].frames == 1 and rows["/c/2.sse"].comment_only == 1
