"""Declared schemas of the raw tables. Column names match the source systems."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.errors import SchemaMismatchError

AMOUNT_TYPE = DecimalType(15, 2)
QUANTITY_TYPE = DecimalType(13, 3)
CIPHERTEXT_TYPE = BinaryType()
TIMESTAMP_TYPE = TimestampType()
INT_TYPE = IntegerType()
LONG_TYPE = LongType()


def _build_schema(field_names: str, **field_types: DataType) -> StructType:
    """Build a schema from space-separated field names, in order. Field types default to string."""
    return StructType(
        [
            StructField(name, field_types.get(name, StringType()))
            for name in field_names.split()
        ]
    )


LOOKUP_FIELDS = {
    "centre": _build_schema("werks name origin bukrs land1 vtweg local_type concept"),
    "storage": _build_schema("werks lgort lgobe"),
    "concept": _build_schema("werks almacen name"),
    "budget": _build_schema("almacen name"),
    "area": _build_schema(
        "feed werks bukrs anio mes id_tiempo metros metros_ex metros_bo",
        anio=INT_TYPE,
        mes=INT_TYPE,
        id_tiempo=INT_TYPE,
        metros=AMOUNT_TYPE,
        metros_ex=AMOUNT_TYPE,
        metros_bo=AMOUNT_TYPE,
    ),
    "rate": _build_schema("kurst fcurr tcurr gdatu ukurs", ukurs=DecimalType(9, 5)),
    "sign_rule": _build_schema(
        "fkart tipo qty_sign value_sign tax_sign",
        qty_sign=INT_TYPE,
        value_sign=INT_TYPE,
        tax_sign=INT_TYPE,
    ),
    "country": _build_schema("land1 landx landx50 natio50 waers"),
    "province": _build_schema("land1 bland bezei"),
    "city": _build_schema("land1 bland city_code city_name def_langu"),
    "label": _build_schema("domname code ddtext"),
    "geo": _build_schema("code name zone"),
    "tariff": _build_schema(
        "zone delivery_mode min_days max_days price",
        min_days=INT_TYPE,
        max_days=INT_TYPE,
        price=AMOUNT_TYPE,
    ),
    "pickup": _build_schema("code werks street province city district"),
}

# Deduplication keys for lookups that are read as one row per key. The latest loaded row supersedes earlier ones.
LOOKUP_KEYS = {
    "centre": ("werks",),
    "sign_rule": ("fkart",),
    "country": ("land1",),
    "label": ("domname", "code"),
    "geo": ("code",),
    "tariff": ("zone", "delivery_mode"),
    "pickup": ("code",),
}

SCHEMAS = {
    "billing_headers": _build_schema(
        "vbeln src mandt fkart vbtyp vtweg bukrs land1 waerk fkdat erdat erzet kunrg kunag till_tax_id "
        "xblnr zuonr zterm sfakn loaded_at",
        till_tax_id=CIPHERTEXT_TYPE,
        loaded_at=TIMESTAMP_TYPE,
    ),
    "billing_lines": _build_schema(
        "vbeln posnr src mandt matnr werks lgort fkimg netwr kzwi1 kzwi2 mwsbp vgbel vgpos aubel "
        "till_seller conditions note loaded_at",
        fkimg=QUANTITY_TYPE,
        netwr=AMOUNT_TYPE,
        kzwi1=AMOUNT_TYPE,
        kzwi2=AMOUNT_TYPE,
        mwsbp=AMOUNT_TYPE,
        till_seller=CIPHERTEXT_TYPE,
        conditions=ArrayType(
            _build_schema("kschl kwert kwert_k", kwert=AMOUNT_TYPE, kwert_k=AMOUNT_TYPE)
        ),
        loaded_at=TIMESTAMP_TYPE,
    ),
    "order_lines": _build_schema(
        "vbeln posnr src mandt auart vbtyp vtweg land1 waerk erdat erzet bstdk bstnk zzestado zzidpago "
        "kunnr matnr werks lgort kwmeng netwr mwsbp wavwr abgru roles loaded_at",
        kwmeng=QUANTITY_TYPE,
        netwr=AMOUNT_TYPE,
        mwsbp=AMOUNT_TYPE,
        wavwr=AMOUNT_TYPE,
        roles=ArrayType(_build_schema("parvw pernr")),
        loaded_at=TIMESTAMP_TYPE,
    ),
    "doc_flow": _build_schema("vbelv vbeln src mandt vbtyp_n matnr erdat erzet tdlnr"),
    "ledger_lines": _build_schema(
        "belnr gjahr buzei bukrs src mandt buzid awtyp h_blart h_budat hkont shkzg dmbtr pswsl matnr "
        "werks lifnr vbel2 posn2",
        dmbtr=AMOUNT_TYPE,
    ),
    "goods_movements": _build_schema(
        "mblnr mjahr zeile src mandt bwart budat_mkpf werks lgort matnr lifnr shkzg menge dmbtr salk3 "
        "waers loaded_at",
        menge=QUANTITY_TYPE,
        dmbtr=AMOUNT_TYPE,
        salk3=AMOUNT_TYPE,
        loaded_at=TIMESTAMP_TYPE,
    ),
    "cost_feeds": _build_schema(
        "feed src land1 fecha matnr legacy_id werks lgort quantity amount",
        legacy_id=LONG_TYPE,
        quantity=AMOUNT_TYPE,
        amount=AMOUNT_TYPE,
    ),
    "card_payments": _build_schema(
        "transaction_id ticket_number created transaction_type transaction_status response_text "
        "payment_brand masked_credit_card card_type issuing_bank currency_code subtotal_iva iva_value "
        "ice_value ip metadata loaded_at",
        transaction_id=LONG_TYPE,
        created=TIMESTAMP_TYPE,
        card_type=CIPHERTEXT_TYPE,
        issuing_bank=CIPHERTEXT_TYPE,
        loaded_at=TIMESTAMP_TYPE,
    ),
    "web_orders": _build_schema(
        "pk code src user_pk created_ts modified_ts status total_price ticket_number delivery_mode buyer "
        "address entries loaded_at",
        pk=LONG_TYPE,
        user_pk=LONG_TYPE,
        created_ts=TIMESTAMP_TYPE,
        modified_ts=TIMESTAMP_TYPE,
        total_price=AMOUNT_TYPE,
        buyer=_build_schema("name email mobile doc_number", doc_number=CIPHERTEXT_TYPE),
        address=_build_schema(
            "name email phone doc_number street note province city district",
            phone=CIPHERTEXT_TYPE,
        ),
        entries=ArrayType(_build_schema("matnr quantity pickup", quantity=INT_TYPE)),
        loaded_at=TIMESTAMP_TYPE,
    ),
    "products": _build_schema(
        "matnr src legacy_id name grp grp1 grp_name brand activity microsite description",
        legacy_id=LONG_TYPE,
    ),
    "partners": _build_schema(
        "partner_no kind src mandt ktokd tax_id name1 email phone erdat",
        tax_id=CIPHERTEXT_TYPE,
        name1=CIPHERTEXT_TYPE,
        email=CIPHERTEXT_TYPE,
        phone=CIPHERTEXT_TYPE,
    ),
    "lookups": _build_schema(
        "row_id kind src mandt spras " + " ".join(LOOKUP_FIELDS),
        row_id=LONG_TYPE,
        **LOOKUP_FIELDS,
    ),
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate that every declared column is present with its declared type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
