"""Record contracts: field lists, wire types and the cell tokens read as missing.

A contract is a flat, ordered list of fields.  The order is the wire order of
the binary record encoding and the column order of conformed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Cell texts that count as a missing value in raw CSV rows (the pandas
# read_csv defaults, the empty string included); matched exactly,
# case-sensitive and untrimmed.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


@dataclass(frozen=True)
class Field:
    """One contract field: name, wire type and whether the wire allows null."""

    name: str
    kind: str  # "string", "double", "int" or "float"
    nullable: bool = False


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def spark_type(self, kind: str) -> T.DataType:
        return {
            "string": T.StringType(),
            "double": T.DoubleType(),
            "int": T.IntegerType(),
            "float": T.DoubleType(),  # 4-byte floats are widened when decoded
        }[kind]

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, self.spark_type(f.kind), True) for f in self.fields]
        )


def _f(name, kind="string", nullable=False):
    return Field(name, kind, nullable)


# Shipment tracking record carried on the trip topic, in wire order.
SHIPMENT = Contract("ShipmentTracking", (
    _f("GpsProvider"), _f("BookingID"), _f("MarketType"), _f("BookingID_Date"),
    _f("vehicle_no"), _f("Origin_Location"), _f("Destination_Location"),
    _f("Org_lat_lon"), _f("Des_lat_lon"), _f("Data_Ping_time"), _f("Planned_ETA"),
    _f("Current_Location"), _f("actual_eta", nullable=True),
    _f("Curr_lat", "double"), _f("Curr_lon", "double"),
    _f("ontime", nullable=True), _f("delay", nullable=True),
    _f("OriginLocation_Code"), _f("DestinationLocation_Code"),
    _f("trip_start_date"), _f("trip_end_date", nullable=True),
    _f("TRANSPORTATION_DISTANCE_IN_KM", "double", nullable=True),
    _f("vehicleType", nullable=True), _f("Driver_Name", nullable=True),
    _f("Driver_MobileNo", nullable=True), _f("customerID"), _f("supplierID"),
    _f("Material_Shipped"),
))

# The next version carries the remarks and no phone numbers.
SHIPMENT_2 = Contract("ShipmentTracking", (
    _f("Remarks", nullable=True), *(f for f in SHIPMENT.fields if f.name != "Driver_MobileNo"),
))
SHIPMENT_VERSIONS = {1: SHIPMENT, 2: SHIPMENT_2}

# Required shipment strings that are filled with the sentinel when missing.
# trip_start_date is required on the wire but deliberately not filled: a trip
# without a start date cannot be carried and is rejected instead.
TRIP_FILLED_STRINGS = (
    "GpsProvider", "BookingID", "MarketType", "BookingID_Date", "vehicle_no",
    "Origin_Location", "Destination_Location", "Org_lat_lon", "Des_lat_lon",
    "Data_Ping_time", "Planned_ETA", "Current_Location", "OriginLocation_Code",
    "DestinationLocation_Code", "customerID", "supplierID", "Material_Shipped",
)
TRIP_NUMERIC = ("Curr_lat", "Curr_lon", "TRANSPORTATION_DISTANCE_IN_KM")
TRIP_SENTINEL = "Unknown"
TRIP_SCHEMA_ID = 1
TRIP_TOPIC = "logistics_data"

# Columns of a stored trip document: id, the 28 contract fields, then the
# two derived fields.
TRIP_STORED_COLUMNS = ["_id", *SHIPMENT.names, "gps_valid", "status"]

# Order delivery record carried on the order topic, in wire order.
ORDER = Contract("OrderDeliveryTracking", tuple(_f(n) for n in (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)))
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_SENTINEL = "UNKNOWN"
ORDER_SCHEMA_ID = 101
ORDER_TOPIC = "ecommerce-orders"
ORDER_TABLE_COLUMNS = [*ORDER.names, "OrderHour", "OrderDayOfWeek"]

# Product record carried on the product topic, in wire order.
PRODUCT = Contract("ProductData", (
    _f("id", "int"), _f("name"), _f("category"), _f("price", "float"),
    _f("last_updated"),
))
PRODUCT_SCHEMA_ID = 7
PRODUCT_TOPIC = "product_updates"
PRODUCT_COLUMNS = ["id", "name", "category", "price", "last_updated"]

# Columns of a stored topic (as a Kafka source presents them).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])
