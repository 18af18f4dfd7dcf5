"""Column names and declared schemas of the shot tables."""

from pyspark.sql import types as T

# The 24 sensor columns of a shot, in table order.
SENSORS = [
    "injection_time", "filling_time", "plasticizing_time", "cycle_time",
    "clamp_close_time", "clamp_open_time", "cushion_position",
    "switch_over_position", "plasticizing_position", "clamp_open_position",
    "max_injection_speed", "max_screw_rpm", "average_screw_rpm",
    "max_injection_pressure", "max_switch_over_pressure", "max_back_pressure",
    "average_back_pressure",
    "barrel_temperature_1", "barrel_temperature_2", "barrel_temperature_3",
    "barrel_temperature_4", "barrel_temperature_5", "barrel_temperature_6",
    "barrel_temperature_7",
]

# Landed columns that no job reads; ngmark is the machine's own reject mark.
UNUSED = [f"mold_temperature_{i}" for i in range(1, 13)] + ["hopper_temperature", "cavity", "ngmark"]

IDENTIFIERS = ["idx", "machine", "product", "product_info", "shot_number"]

# The eleven labelling features; the order matters for the column-by-column fence.
LABEL_FEATURES = [
    "average_back_pressure", "average_screw_rpm", "clamp_close_time",
    "clamp_open_position", "cushion_position", "cycle_time", "filling_time",
    "injection_time", "plasticizing_position", "plasticizing_time",
    "switch_over_position",
]

# Inputs of the reconstruction network, in network order.
AUTOENCODER_FEATURES = ["filling_time", "plasticizing_time", "cycle_time", "cushion_position"]

# Inputs of the one-class boundary.
ONE_CLASS_FEATURES = ["cycle_time", "cushion_position"]

# Sensors turned into per-sensor series (all but clamp_open_time,
# plasticizing_position and barrel_temperature_1).
SERIES_SENSORS = [
    "injection_time", "filling_time", "plasticizing_time", "cycle_time",
    "clamp_close_time", "cushion_position", "switch_over_position",
    "clamp_open_position", "max_injection_speed", "max_screw_rpm",
    "average_screw_rpm", "max_injection_pressure", "max_switch_over_pressure",
    "max_back_pressure", "average_back_pressure",
    "barrel_temperature_2", "barrel_temperature_3", "barrel_temperature_4",
    "barrel_temperature_5", "barrel_temperature_6", "barrel_temperature_7",
]

# Source field names of the change-log documents, mapped to our column names.
SOURCE_FIELDS = {
    "idx": "idx",
    "Machine_Name": "machine",
    "Additional_Info_1": "product",
    "Additional_Info_2": "product_info",
    "Shot_Number": "shot_number",
    "TimeStamp": "ts",
    "Injection_Time": "injection_time",
    "Filling_Time": "filling_time",
    "Plasticizing_Time": "plasticizing_time",
    "Cycle_Time": "cycle_time",
    "Clamp_Close_Time": "clamp_close_time",
    "Clamp_open_time": "clamp_open_time",
    "Cushion_Position": "cushion_position",
    "Switch_Over_Position": "switch_over_position",
    "Plasticizing_Position": "plasticizing_position",
    "Clamp_Open_Position": "clamp_open_position",
    "Max_Injection_Speed": "max_injection_speed",
    "Max_Screw_RPM": "max_screw_rpm",
    "Average_Screw_RPM": "average_screw_rpm",
    "Max_Injection_Pressure": "max_injection_pressure",
    "Max_Switch_Over_Pressure": "max_switch_over_pressure",
    "Max_Back_Pressure": "max_back_pressure",
    "Average_Back_Pressure": "average_back_pressure",
    "Barrel_Temperature_1": "barrel_temperature_1",
    "Barrel_Temperature_2": "barrel_temperature_2",
    "Barrel_Temperature_3": "barrel_temperature_3",
    "Barrel_Temperature_4": "barrel_temperature_4",
    "Barrel_Temperature_5": "barrel_temperature_5",
    "Barrel_Temperature_6": "barrel_temperature_6",
    "Barrel_Temperature_7": "barrel_temperature_7",
}

HEADER_IDX = "idx"  # value of idx in a landed copy of the CSV header

LANDED_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in IDENTIFIERS + ["ts"] + SENSORS + UNUSED]
)

# Typed, cleaned shot table.
SHOT_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("machine", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("product_info", T.StringType()),
        T.StructField("shot_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SENSORS]
)
SHOT_COLUMNS = [f.name for f in SHOT_SCHEMA.fields]

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

WEIGHT_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("_time", T.TimestampType()),
        T.StructField("_measurement", T.StringType()),
        T.StructField("_field", T.StringType()),
        T.StructField("_value", T.DoubleType()),
        T.StructField("_start", T.TimestampType()),
        T.StructField("_stop", T.TimestampType()),
    ]
)

LEDGER_COUNTS = ["produced", "defects", "crack", "foreign_matter", "shrinkage", "startup", "bubble"]
LEDGER_WEATHER = ["temperature", "humidity", "fine_dust"]
LEDGER_UNUSED = ["raw_material", "defect_rate", "defect_amount", "_", "_1"]
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("production_date", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LEDGER_COUNTS + LEDGER_WEATHER + ["air_quality"] + LEDGER_UNUSED]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("inserted_time", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    ]
)
