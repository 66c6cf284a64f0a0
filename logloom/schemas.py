"""Fixed schemas of the request log, the metadata log and the reduced output.

Columns bind by position; nothing is inferred.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_S, _I, _D = StringType(), IntegerType(), DoubleType()

# The 77 request-log columns in file order, with their declared types.
REQUEST_FIELDS = [
    ("request_time", _S), ("placement_id", _I), ("media_type", _S), ("ip", _S),
    ("latitude", _D), ("longitude", _D), ("city", _S), ("zip", _S), ("dma", _I),
    ("state", _S), ("gender", _S), ("birth_year", _I), ("consumer_id", _S),
    ("delivered_receipt_id", _S), ("zip_from_publisher", _S), ("zip_from_lat_lon", _S),
    ("zip_from_ip", _S), ("income", _S), ("country", _S), ("response_type", _I),
    ("ip_address_from_wifi", _S), ("user_agent", _S), ("mobile_device_os", _S),
    ("mobile_device_model", _S), ("mobile_device_os_version", _S),
    ("mobile_device_pointing_method", _S), ("street_name", _S), ("street_number", _S),
    ("radius", _D), ("keyword", _S), ("userid", _S), ("page_url", _S),
    ("mobile_device_brand", _S), ("carrier", _S), ("isp", _S), ("date_stamp_of_entry", _S),
    ("hour", _I), ("hours_since_epoch", _I), ("datekey", _I), ("request_id", _S),
    ("total_ad_serve_time", _I), ("consumer_lookup_time", _I),
    ("consumer_latlng_to_loc_lookup_time", _I), ("consumer_ip_to_loc_lookup_time", _I),
    ("timezone_offset", _I), ("consumer_id_method", _I), ("ate", _S), ("device_type", _S),
    ("bid_price_floor", _D), ("ad_width", _I), ("ad_height", _I), ("bid_id", _S),
    ("location_type", _I), ("app_id", _S), ("site_id", _S), ("mraid_version", _I),
    ("marketing_name", _S), ("device_brand_from_request", _S),
    ("device_model_from_request", _S), ("request_category", _S), ("request_source", _I),
    ("at_home_or_away", _I), ("iso_language", _S), ("video_max_duration", _I),
    ("video_min_duration", _I), ("clear_device_id", _S), ("assigned_household_id", _S),
    ("assigned_household_source", _I), ("assigned_household_dha", _S), ("boost_flag", _I),
    ("app_name", _S), ("site_name", _S), ("publisher_id", _S), ("publisher_name", _S),
    ("app_bundle", _S), ("store_url", _S), ("secure", _I),
]

REQUEST_SCHEMA = StructType([StructField(n, t, True) for n, t in REQUEST_FIELDS])

# The five metadata-log columns in file order; all are strings.
METADATA_FIELDS = [
    ("request_time", _S), ("request_id", _S), ("user_agent", _S), ("bid_id", _S),
    ("iab_category", _S),
]

METADATA_SCHEMA = StructType([StructField(n, t, True) for n, t in METADATA_FIELDS])

# The 13 request columns the reduction carries unchanged, in output order.
CARRIED_COLUMNS = [
    "timezone_offset", "consumer_id", "gender", "birth_year", "latitude", "longitude",
    "location_type", "ip", "request_id", "at_home_or_away", "app_id", "app_bundle",
    "request_source",
]

# Request columns most row-level reports copy unchanged.
REQUEST_CORE_COLUMNS = ["request_time"] + CARRIED_COLUMNS + ["consumer_id_method", "log_day"]

# The 14 columns of a projected request and the 15 of a reduced one.
PROJECTED_COLUMNS = ["time_stamp"] + CARRIED_COLUMNS
REDUCED_COLUMNS = PROJECTED_COLUMNS + ["iab_category"]

_REQUEST_TYPES = dict(REQUEST_FIELDS)

REDUCED_SCHEMA = StructType(
    [StructField("time_stamp", LongType(), True)]
    + [StructField(n, _REQUEST_TYPES[n], True) for n in CARRIED_COLUMNS]
    + [StructField("iab_category", _S, True)]
)

# Consumer id sent by devices with ad tracking disabled.
ZERO_CONSUMER_ID = "00000000-0000-0000-0000-000000000000"
