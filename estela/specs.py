"""Declarative table descriptions.

One ``TableSpec`` per replicated table yields the replica row schema, the
JSON wire schema of its change topic, the log schema (row plus ``deleted``,
``log_partition``, ``log_offset``) and the declared constraints. Operators take
specs, so they work on any table; the sales/operations star is one instance.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LOG_META = ("deleted", "log_partition", "log_offset")

# Wire forms of the change topics: how each replica type travels in JSON.
WIRE_TEXT = "text"            # JSON string
WIRE_BOOL = "bool"            # JSON boolean
WIRE_INT = "int"              # JSON integer
WIRE_DECIMAL = "decimal"      # JSON string holding the plain decimal
WIRE_MICROS = "micros"        # JSON integer, microseconds since epoch
WIRE_DAYS = "days"            # JSON integer, days since epoch


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    required: bool = False

    @property
    def wire(self) -> str:
        t = self.dtype
        if isinstance(t, T.StringType):
            return WIRE_TEXT
        if isinstance(t, T.BooleanType):
            return WIRE_BOOL
        if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return WIRE_INT
        if isinstance(t, T.DecimalType):
            return WIRE_DECIMAL
        if isinstance(t, T.TimestampType):
            return WIRE_MICROS
        if isinstance(t, T.DateType):
            return WIRE_DAYS
        raise ValueError(f"no wire form for {t}")


@dataclass(frozen=True)
class TableSpec:
    name: str
    topic: str
    columns: tuple[Column, ...]
    key: str = "id"
    unique: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def row_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def log_schema(self) -> T.StructType:
        return T.StructType(
            self.row_schema.fields
            + [
                T.StructField("deleted", T.ByteType(), False),
                T.StructField("log_partition", T.IntegerType(), False),
                T.StructField("log_offset", T.LongType(), False),
            ]
        )

    @property
    def log_columns(self) -> list[str]:
        return self.column_names + list(LOG_META)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _dec(p: int, s: int = 2) -> T.DecimalType:
    return T.DecimalType(p, s)


S, B, I, TS, D = T.StringType(), T.BooleanType(), T.IntegerType(), T.TimestampType(), T.DateType()

# Length limits and required columns follow the source database's DDL.
CUSTOMERS = TableSpec(
    "dim_clientes",
    "erp.dim.dim_clientes",
    (
        Column("id", S),
        Column("nombre", S, 150, True),
        Column("sector", S, 80),
        Column("region", S, 80),
        Column("tipo", S, 50),
        Column("activo", B),
        Column("created_at", TS),
    ),
)

PRODUCTS = TableSpec(
    "dim_productos",
    "erp.dim.dim_productos",
    (
        Column("id", S),
        Column("nombre", S, 150, True),
        Column("categoria", S, 80),
        Column("unidad", S, 30),
        Column("precio", _dec(12)),
        Column("activo", B),
        Column("created_at", TS),
    ),
)

EMPLOYEES = TableSpec(
    "dim_empleados",
    "erp.dim.dim_empleados",
    (
        Column("id", S),
        Column("nombre", S, 150, True),
        Column("area", S, 80),
        Column("puesto", S, 80),
        Column("nivel", S, 30),
        Column("activo", B),
        Column("fecha_ingreso", D),
        Column("created_at", TS),
    ),
)

SALES = TableSpec(
    "fact_ventas",
    "erp.fact.fact_ventas",
    (
        Column("id", S),
        Column("id_cliente", S),
        Column("id_producto", S),
        Column("id_empleado", S),
        Column("cantidad", I),
        Column("monto", _dec(14)),
        Column("descuento", _dec(5)),
        Column("estatus", S),
        Column("fecha_venta", TS),
        Column("created_at", TS),
        Column("region", S),
    ),
)

TICKETS = TableSpec(
    "fact_operaciones",
    "erp.fact.fact_operaciones",
    (
        Column("id", S),
        Column("id_cliente", S),
        Column("id_empleado", S),
        Column("tipo", S),
        Column("descripcion", S),
        Column("estatus", S),
        Column("prioridad", S),
        Column("tiempo_resolucion_hrs", _dec(6)),
        Column("fecha_apertura", TS),
        Column("fecha_cierre", TS),
        Column("created_at", TS),
    ),
)

BUDGET = TableSpec(
    "fact_presupuesto",
    "erp.fact.fact_presupuesto",
    (
        Column("id", S),
        Column("area", S),
        Column("mes", I),
        Column("anio", I),
        Column("asignado", _dec(14)),
        Column("ejercido", _dec(14)),
        Column("comprometido", _dec(14)),
        Column("estatus", S),
        Column("created_at", TS),
    ),
)

GRANTS = TableSpec(
    "user_region_mapping",
    "erp.dim.user_region_mapping",
    (
        Column("id", S),
        Column("email", S, 255, True),
        Column("username", S, 100, True),
        Column("region", S, 50, True),
        Column("is_admin", B),
        Column("created_at", TS),
        Column("updated_at", TS),
    ),
    unique=("email",),
)

STAR = (CUSTOMERS, PRODUCTS, EMPLOYEES, SALES, TICKETS, BUDGET)
REPLICATED = (CUSTOMERS, PRODUCTS, EMPLOYEES, GRANTS, SALES, TICKETS, BUDGET)
BY_NAME = {s.name: s for s in REPLICATED}
BY_TOPIC = {s.topic: s for s in REPLICATED}

# Payroll tables copied in bulk (no change log; appended and counted).
PAYROLL_PROCESSES = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("dsidentificador", S),
        T.StructField("dsnombreproceso", S),
        T.StructField("fcfecharegistropago", TS),
        T.StructField("fcfechainiciopago", TS),
        T.StructField("fcfechafinpago", TS),
        T.StructField("dependencia_id", S),
        T.StructField("periodicidad_id", S),
        T.StructField("tipo_nomina_id", S),
        T.StructField("boactivo", B),
        T.StructField("boeliminar", B),
        T.StructField("mes_id", S),
        T.StructField("anio_fiscal_id", S),
    ]
)

_DBL = T.DoubleType()
PAYROLL_INVOICES = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("fcfecharegistro", TS),
        T.StructField("estatus_factura_id", S),
        T.StructField("boactivo", B),
        T.StructField("noservidorpublico", S),
        T.StructField("dsnombre", S),
        T.StructField("dsrfc", S),
        T.StructField("ndtotalpercepciones", _DBL),
        T.StructField("ndtotaldeducciones", _DBL),
        T.StructField("ndneto", _DBL),
        T.StructField("jsfactura", S),
        T.StructField("uiidentificador_factura", S),
        T.StructField("xmlfactura", S),
        T.StructField("codigo_registro_head_id", S),
        T.StructField("codigo_registro_foot_id", S),
        T.StructField("dscurp", S),
        T.StructField("noquincena", S),
        T.StructField("ndisr", _DBL),
        T.StructField("uuid_referencia", S),
        T.StructField("ndsubsidio", _DBL),
        T.StructField("proceso_timbrado_id", S),
    ]
)

PAYROLL = {"ct_procesotimbrados": PAYROLL_PROCESSES, "ct_facturas": PAYROLL_INVOICES}
