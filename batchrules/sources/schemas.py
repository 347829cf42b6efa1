"""Declared schemas, keys and constraints of the input and result tables.

Inputs are read with these schemas instead of inferring them, so a job sees the
same types whatever files hold the data, and Parquet only decodes the columns a
plan asks for.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def _schema(ddl: str) -> StructType:
    """A schema from ``"name type, ..."`` (no session needed, unlike ``fromDDL``)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, typ = part.split()
        fields.append(StructField(name, _type(typ), True))
    return StructType(fields)


INPUT_SCHEMAS: dict[str, StructType] = {
    # bank
    "cliente": _schema(
        "nro_cliente bigint, numrun bigint, dvrun string, pnombre string, snombre string, "
        "appaterno string, apmaterno string, cod_tipo_cliente int"
    ),
    "tipo_cliente": _schema("cod_tipo_cliente int, nombre_tipo_cliente string"),
    "credito_cliente": _schema(
        "nro_solic_credito bigint, nro_cliente bigint, cod_credito int, "
        "fecha_solic_cred date, monto_solicitado decimal(10,0)"
    ),
    "cuota_credito_cliente": _schema(
        "nro_solic_credito bigint, nro_cuota int, fecha_venc_cuota date, "
        "valor_cuota decimal(10,0), fecha_pago_cuota date, monto_pagado decimal(10,0)"
    ),
    "solicitud_postergacion": _schema(
        "nro_solic_credito bigint, ronda int, cantidad_cuotas int"
    ),
    # HR
    "empleado": _schema(
        "id_emp bigint, numrun_emp bigint, dvrun_emp string, pnombre_emp string, "
        "snombre_emp string, appaterno_emp string, apmaterno_emp string, fecha_nac date, "
        "fecha_contrato date, sueldo_base bigint, id_estado_civil int"
    ),
    "estado_civil": _schema("id_estado_civil int, nombre_estado_civil string"),
    # clinic
    "paciente": _schema(
        "pac_run bigint, dv_run string, pnombre string, snombre string, apaterno string, "
        "amaterno string, fecha_nacimiento date"
    ),
    "medico": _schema(
        "med_run bigint, dv_run string, pnombre string, snombre string, apaterno string, "
        "amaterno string, uni_id int"
    ),
    "atencion": _schema(
        "ate_id bigint, pac_run bigint, med_run bigint, esp_id int, fecha_atencion date"
    ),
    "pago_atencion": _schema(
        "ate_id bigint, fecha_venc_pago timestamp_ntz, fecha_pago timestamp_ntz"
    ),
    "especialidad": _schema("esp_id int, nombre string"),
    "unidad": _schema("uni_id int, nombre string"),
}

# Fixed catalogues: a handful of codes each, never growing with the data.
CODE_TABLES = ("tipo_cliente", "estado_civil", "especialidad", "unidad")
CODE_TABLE_MAX_ROWS = 10_000

# Declared keys.  Rows that share a key are exact copies in the facts tables
# (repeated loads), so deduplicating on the key equals removing exact repeats.
INPUT_KEYS: dict[str, tuple[str, ...]] = {
    "tipo_cliente": ("cod_tipo_cliente",),
    "estado_civil": ("id_estado_civil",),
    "especialidad": ("esp_id",),
    "unidad": ("uni_id",),
    "cliente": ("nro_cliente",),
    "credito_cliente": ("nro_solic_credito",),
    "cuota_credito_cliente": ("nro_solic_credito", "nro_cuota"),
    "empleado": ("id_emp",),
    "paciente": ("pac_run",),
    "medico": ("med_run",),
    "atencion": ("ate_id",),
    "pago_atencion": ("ate_id",),
}

OUTPUT_SCHEMAS: dict[str, StructType] = {
    "cliente_todosuma": _schema(
        "nro_cliente bigint, run_cliente string, nombre_cliente string, tipo_cliente string, "
        "monto_solic_creditos decimal(20,0), monto_pesos_todosuma bigint"
    ),
    "usuario_clave": _schema(
        "id_emp bigint, numrun_emp bigint, dvrun_emp string, nombre_empleado string, "
        "nombre_usuario string, clave_usuario string"
    ),
    "pago_moroso": _schema(
        "posicion bigint, pac_run bigint, pac_dv_run string, pac_nombre string, ate_id bigint, "
        "fecha_venc_pago timestamp_ntz, fecha_pago timestamp_ntz, "
        "dias_morosidad decimal(12,5), especialidad_atencion string, "
        "monto_multa decimal(18,2)"
    ),
    "medico_servicio_comunidad": _schema(
        "id_med_scomun bigint, unidad string, run_medico string, nombre_medico string, "
        "correo_institucional string, total_aten_medicas bigint, destinacion string"
    ),
    "atenciones_medico": _schema("med_run bigint, total_aten_medicas bigint"),
    "alertas_mora": _schema(
        "nro_solic_credito bigint, nro_cuota int, valor_cuota decimal(10,0), fecha_alerta date, "
        "fecha_cierre date"
    ),
    # Instalments followed between micro-batches.  ``visto`` is the last day of an instalment's events; the row
    # without a key holds the last day of all.
    "cuotas_seguidas": _schema(
        "nro_solic_credito bigint, nro_cuota int, anunciada date, vence date, valor decimal(10,0), pagada date, "
        "visto date, alertada boolean, cerrada boolean, avisa boolean, cierra boolean, abierta boolean"
    ),
    "cruce_atencion_pago": _schema(
        "ate_id bigint, pac_run bigint, fecha_atencion date, fecha_venc_pago timestamp_ntz, "
        "fecha_pago timestamp_ntz, estado string"
    ),
}

# Events of loan instalments, as a stream brings them.
INSTALMENT_EVENTS = _schema(
    "evento string, dia date, nro_solic_credito bigint, nro_cuota int, fecha_venc_cuota date, "
    "valor_cuota decimal(10,0)"
)

OUTPUT_SCHEMAS["cuota_credito_cliente"] = INPUT_SCHEMAS["cuota_credito_cliente"]


# Declared constraints of the community-service roster table: every column is
# NOT NULL, the id is the primary key, text widths in characters and the
# largest value of the two-digit numbers.
ROSTER_CONSTRAINTS = {
    "not_null": (
        "id_med_scomun", "unidad", "run_medico", "nombre_medico",
        "correo_institucional", "total_aten_medicas", "destinacion",
    ),
    "key": ("id_med_scomun",),
    "width": {
        "unidad": 50,
        "run_medico": 15,
        "nombre_medico": 50,
        "correo_institucional": 25,
        "destinacion": 50,
    },
    "max_value": {"id_med_scomun": 99, "total_aten_medicas": 99},
}
