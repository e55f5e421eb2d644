"""Column names and types shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER = "numero_de_cliente"
MONTH = "foto_mes"
KEYS = (CUSTOMER, MONTH)
AGE = "cliente_edad"
TENURE = "cliente_antiguedad"

LABEL = "clase_ternaria"
WEIGHT = "clase_peso"
TARGET_ANY_CHURN = "clase_binaria"
TARGET_CHURN_IN_TWO_MONTHS = "clase_binaria_2"
LABEL_COLUMNS = (LABEL, WEIGHT, TARGET_ANY_CHURN, TARGET_CHURN_IN_TWO_MONTHS)

CHURN_NEXT_MONTH = "BAJA+1"
CHURN_IN_TWO_MONTHS = "BAJA+2"
RETAINED = "Continua"

EXPERIMENT = "experimento"
SEED = "semilla"
SCORE = "predicted"
POSITION = "posicion"
FEATURE = "feature"
COMBINATION = "combinacion"

CARD_BRANDS = ("master", "visa")

# Snapshot extract columns that precede the credit card fields, in file order.
_BANK_FIELDS = """
    numero_de_cliente foto_mes active_quarter cliente_vip internet cliente_edad cliente_antiguedad
    mrentabilidad mrentabilidad_annual mcomisiones mactivos_margen mpasivos_margen cproductos
    tcuentas ccuenta_corriente mcuenta_corriente_adicional mcuenta_corriente ccaja_ahorro
    mcaja_ahorro mcaja_ahorro_adicional mcaja_ahorro_dolares cdescubierto_preacordado
    mcuentas_saldo ctarjeta_debito ctarjeta_debito_transacciones mautoservicio ctarjeta_visa
    ctarjeta_visa_transacciones mtarjeta_visa_consumo ctarjeta_master
    ctarjeta_master_transacciones mtarjeta_master_consumo cprestamos_personales
    mprestamos_personales cprestamos_prendarios mprestamos_prendarios cprestamos_hipotecarios
    mprestamos_hipotecarios cplazo_fijo mplazo_fijo_dolares mplazo_fijo_pesos cinversion1
    minversion1_pesos minversion1_dolares cinversion2 minversion2 cseguro_vida cseguro_auto
    cseguro_vivienda cseguro_accidentes_personales ccaja_seguridad cpayroll_trx mpayroll mpayroll2
    cpayroll2_trx ccuenta_debitos_automaticos mcuenta_debitos_automaticos
    ctarjeta_visa_debitos_automaticos mtarjeta_visa_debitos_automaticos
    ctarjeta_master_debitos_automaticos mttarjeta_master_debitos_automaticos cpagodeservicios
    mpagodeservicios cpagomiscuentas mpagomiscuentas ccajeros_propios_descuentos
    mcajeros_propios_descuentos ctarjeta_visa_descuentos mtarjeta_visa_descuentos
    ctarjeta_master_descuentos mtarjeta_master_descuentos ccomisiones_mantenimiento
    mcomisiones_mantenimiento ccomisiones_otras mcomisiones_otras cforex cforex_buy mforex_buy
    cforex_sell mforex_sell ctransferencias_recibidas mtransferencias_recibidas
    ctransferencias_emitidas mtransferencias_emitidas cextraccion_autoservicio
    mextraccion_autoservicio ccheques_depositados mcheques_depositados ccheques_emitidos
    mcheques_emitidos ccheques_depositados_rechazados mcheques_depositados_rechazados
    ccheques_emitidos_rechazados mcheques_emitidos_rechazados tcallcenter
    ccallcenter_transacciones thomebanking chomebanking_transacciones ccajas_transacciones
    ccajas_consultas ccajas_depositos ccajas_extracciones ccajas_otras catm_trx matm
    catm_trx_other matm_other ctrx_quarter tmobile_app cmobile_app_trx
""".split()

# Extract fields that repeat for each credit card brand, in file order.
_CARD_FIELDS = """
    delinquency status mfinanciacion_limite fvencimiento finiciomora msaldototal msaldopesos
    msaldodolares mconsumospesos mconsumosdolares mlimitecompra madelantopesos madelantodolares
    fultimo_cierre mpagado mpagospesos mpagosdolares fechaalta mconsumototal cconsumos
    cadelantosefectivo mpagominimo
""".split()

TEXT_NUMBER_COLUMNS = ("tmobile_app", "cmobile_app_trx")


def _infer_field_type(field: str) -> DataType:
    if field == CUSTOMER:
        return LongType()
    if field in TEXT_NUMBER_COLUMNS:
        return StringType()
    return DoubleType() if field.startswith("m") else IntegerType()


SNAPSHOT_SCHEMA = StructType(
    [StructField(field, _infer_field_type(field)) for field in _BANK_FIELDS]
    + [
        StructField(f"{brand}_{field}", _infer_field_type(field))
        for brand in CARD_BRANDS
        for field in _CARD_FIELDS
    ]
)
