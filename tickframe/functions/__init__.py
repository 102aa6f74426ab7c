"""Column expressions: JSON codec, time zones and numeric guards."""

from tickframe.functions.codec import decode_quote, encode_quote, event_time_from_millis, utf8_text
from tickframe.functions.numeric import full_frame, min_max_scale, min_max_unscale, nan_to_null, present
from tickframe.functions.timefn import (NEW_YORK, hour_minute_label, local_wall_clock,
                                        wall_clock_text_to_instant)

__all__ = [
    "NEW_YORK", "decode_quote", "encode_quote", "event_time_from_millis", "full_frame",
    "hour_minute_label", "local_wall_clock", "min_max_scale",
    "min_max_unscale", "nan_to_null", "present", "utf8_text", "wall_clock_text_to_instant",
]
