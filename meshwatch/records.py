"""JSON keys, column names and schema of a sensor record."""

# JSON keys of the measures that every sensor reports, in record order.
MEASURE_KEYS = (
    "Packet_Rate",
    "Packet_Drop_Rate",
    "Packet_Duplication_Rate",
    "Data_Throughput",
    "Signal_Strength",
    "SNR",
    "Battery_Level",
    "Energy_Consumption_Rate",
    "Number_of_Neighbors",
    "Route_Request_Frequency",
    "Route_Reply_Frequency",
    "Data_Transmission_Frequency",
    "Data_Reception_Frequency",
    "Error_Rate",
    "CPU_Usage",
    "Memory_Usage",
    "Bandwidth",
)

# JSON keys of the remaining record fields.
SENSOR_KEY = "sensorId"
ADDRESS_KEY = "IP_Address"
PINGED_KEY = "Pinged_IP"
LABEL_KEY = "Is_Malicious"
RECORD_KEYS = (SENSOR_KEY, ADDRESS_KEY, *MEASURE_KEYS, PINGED_KEY, LABEL_KEY)

# JSON keys added during ingestion, training and scoring.
CLIENT_KEY = "clientId"
TIME_KEY = "DATE_TIME"
PROCESSED_KEY = "processed"
PREDICTION_KEY = "prediction"

# Table columns use the same names in lowercase snake_case.
MEASURES = tuple(key.lower() for key in MEASURE_KEYS)
LABEL = LABEL_KEY.lower()
RECORD_COLUMNS = ("sensor_id", "ip_address", *MEASURES, "pinged_ip", LABEL)
MEASURES_DDL = ", ".join(f"{measure} double" for measure in MEASURES)
RECORD_DDL = f"sensor_id bigint, ip_address string, {MEASURES_DDL}, pinged_ip string, {LABEL} int"

_KEY_OF_COLUMN = dict(zip(RECORD_COLUMNS, RECORD_KEYS))


def record_key(column: str) -> str:
    """Return the JSON key for a column; names outside the record schema are returned unchanged."""
    return _KEY_OF_COLUMN.get(column, column)
