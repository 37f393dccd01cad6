"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INTEGER = LongType()
REAL = DoubleType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "devices": make_schema(
        device_pk=KEY,
        last_edited=TIME,
        name=TEXT,
        in_service=FLAG,
        service_level=TEXT,
        type=TEXT,
        physicalsubtype=TEXT,
        virtualsubtype=TEXT,
        serial_no=TEXT,
        virtual_host=FLAG,
        network_device=FLAG,
        os_architecture=TEXT,
        total_cpus=INTEGER,
        core_per_cpu=INTEGER,
        cpu_speed=REAL,
        threads_per_core=INTEGER,
        ram=REAL,
        ram_size_type=TEXT,
        os_name=TEXT,
        os_version=TEXT,
        os_version_no=TEXT,
        asset_no=TEXT,
        bios_version=TEXT,
        bios_revision=TEXT,
        bios_release_date=DATE,
        os_fk=KEY,
        hardware_fk=KEY,
        storage_room_fk=KEY,
        calculated_rack_fk=KEY,
        calculated_room_fk=KEY,
        calculated_building_fk=KEY,
        host_device_fk=KEY,
    ),
    "discoveries": make_schema(
        device_fk=KEY,
        kind=TEXT,
        name=TEXT,
        version=TEXT,
        partmodel_fk=KEY,
        seen_at=TIME,
        received_at=TIME,
    ),
    "mountpoints": make_schema(
        mountpoint_pk=KEY,
        device_fk=KEY,
        mountpoint=TEXT,
        label=TEXT,
        filesystem=TEXT,
        fstype_name=TEXT,
        capacity=INTEGER,
        free_capacity=INTEGER,
    ),
    "device_resources": make_schema(device_fk=KEY, resource_fk=KEY, relation=TEXT),
    "ip_addresses": make_schema(
        ipaddress_pk=KEY, device_fk=KEY, ip_address=TEXT, label=TEXT
    ),
    "dns_records": make_schema(
        dnsrecord_pk=KEY, name=TEXT, content=TEXT, dnszone_fk=KEY, type=TEXT
    ),
    "cloud_instances": make_schema(
        cloudinstance_pk=KEY,
        device_fk=KEY,
        vendor_fk=KEY,
        account=TEXT,
        service_name=TEXT,
        instance_id=TEXT,
        instance_name=TEXT,
        instance_type=TEXT,
        status=TEXT,
        location=TEXT,
        notes=TEXT,
    ),
    "purchases": make_schema(
        purchase_pk=KEY,
        po_date=DATE,
        cost=MONEY,
        order_no=TEXT,
        cc_code=TEXT,
        cc_description=TEXT,
    ),
    "purchase_lines": make_schema(purchaselineitem_pk=KEY, purchase_fk=KEY, cost=MONEY),
    "lookups": make_schema(
        lookup_pk=KEY,
        kind=TEXT,
        name=TEXT,
        vendor_fk=KEY,
        category_name=TEXT,
        type_id=INTEGER,
        size=REAL,
        rack_row=TEXT,
        os_fk=KEY,
        version=TEXT,
        eol=DATE,
        eos=DATE,
    ),
    "device_snapshots": make_schema(
        device_pk=KEY,
        snapshot_at=TIME,
        last_edited=TIME,
        name=TEXT,
        in_service=FLAG,
        service_level=TEXT,
        os_name=TEXT,
        os_version=TEXT,
        total_cpus=INTEGER,
        capacity=INTEGER,
        free_capacity=INTEGER,
    ),
    "export_records": make_schema(file_name=TEXT, record_no=INTEGER, record_text=TEXT),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong data type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in TABLE_SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: " + "; ".join(errors))
