"""Column names, class values and schemas for the transit catalog and its feeds.

An *object* is a periodic dip in a star's brightness. It is described by *measures* and has a
*class*: confirmed planet, false positive or candidate.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_COLUMN = "rowid"
STAR_ID_COLUMN = "kepid"
CLASS_COLUMN = "koi_disposition"
RELEASE_COLUMN = "koi_tce_delivname"
RADIUS_RATIO_COLUMN = "koi_ror"

# Class values, exactly as they appear in the catalog.
CONFIRMED = "CONFIRMED"
FALSE_POSITIVE = "FALSE POSITIVE"
CANDIDATE = "CANDIDATE"

# Reasons for rejecting an object. They leak the label, so they must not be used as features.
FLAG_COLUMNS = ("koi_fpflag_nt", "koi_fpflag_ss", "koi_fpflag_co", "koi_fpflag_ec")

# Columns that cleaning drops by name, in table order: identifiers, flags and provenance.
METADATA_COLUMNS = (
    "index",
    "kepid",
    "kepoi_name",
    "kepler_name",
    "koi_vet_date",
    "koi_pdisposition",
    "koi_fpflag_nt",
    "koi_fpflag_ss",
    "koi_fpflag_co",
    "koi_fpflag_ec",
    "koi_disp_prov",
    "koi_comment",
    "koi_fittype",
    "koi_limbdark_mod",
    "koi_parm_prov",
    "koi_tce_delivname",
    "koi_trans_mod",
    "koi_datalink_dvr",
    "koi_datalink_dvs",
    "koi_sparprov",
    "koi_eccen_err1",
)

# Columns that this library's jobs use to track row lineage. They are never used as features.
LINEAGE_COLUMNS = ("delivery_id", "source_file", "old_disposition", "vetting_id")

# Each of these is followed by its upper error NAME_err1 and its signed lower error NAME_err2.
MEASURES_WITH_ERRORS = (
    "koi_period",
    "koi_time0bk",
    "koi_impact",
    "koi_duration",
    "koi_depth",
    "koi_ror",
    "koi_prad",
    "koi_steff",
    "koi_slogg",
    "koi_srad",
)

# Positional feature names for objects that are stored only as vectors.
VECTOR_FEATURES = tuple(f"position_{position}" for position in range(120))


def get_measure_columns(measure: str) -> tuple[str, str, str]:
    """Return the column names of a measure, its upper error and its lower error."""
    return measure, f"{measure}_err1", f"{measure}_err2"


def get_bound_columns(measure: str) -> dict[str, tuple[str, str]]:
    """Map a measure's upper and lower bound names to the two columns summed to compute each."""
    _, upper_error, lower_error = get_measure_columns(measure)
    return {
        f"{measure}_max": (measure, upper_error),
        f"{measure}_min": (measure, lower_error),
    }


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_MEASURE_FIELDS = [
    *_fields(
        DoubleType(),
        *(
            name
            for measure in MEASURES_WITH_ERRORS
            for name in get_measure_columns(measure)
        ),
    ),
    *_fields(
        DoubleType(), "koi_time0", "koi_eccen", "koi_longp", "koi_ingress", "koi_sma"
    ),
    *_fields(DoubleType(), "koi_incl", "koi_teq", "koi_insol", "koi_dor"),
    *_fields(
        DoubleType(),
        "koi_ldm_coeff1",
        "koi_ldm_coeff2",
        "koi_ldm_coeff3",
        "koi_ldm_coeff4",
    ),
    *_fields(DoubleType(), "koi_model_snr", "koi_bin_oedp_sig", "koi_dicco_msky"),
    *_fields(
        DoubleType(),
        "koi_smet",
        "koi_smass",
        "koi_ra",
        "koi_dec",
        "koi_mag",
        "koi_cadence",
    ),
    *_fields(IntegerType(), "koi_count", "koi_num_transits", "koi_tce_plnt_num"),
]

MEASURES = tuple(field.name for field in _MEASURE_FIELDS)

CATALOG_SCHEMA = StructType(
    [
        *_fields(LongType(), KEY_COLUMN, STAR_ID_COLUMN),
        *_fields(
            StringType(), "kepoi_name", "kepler_name", CLASS_COLUMN, "koi_vet_stat"
        ),
        *_fields(DateType(), "koi_vet_date"),
        *_fields(StringType(), "koi_pdisposition"),
        *_fields(IntegerType(), *FLAG_COLUMNS),
        *_fields(
            StringType(),
            "koi_disp_prov",
            "koi_comment",
            "koi_fittype",
            "koi_limbdark_mod",
        ),
        *_fields(StringType(), "koi_parm_prov", RELEASE_COLUMN, "koi_trans_mod"),
        *_fields(StringType(), "koi_datalink_dvr", "koi_datalink_dvs", "koi_sparprov"),
        *_fields(DoubleType(), "koi_eccen_err1"),
        *_MEASURE_FIELDS,
    ]
)

EXPORT_SCHEMA = StructType([*_fields(LongType(), "index"), *CATALOG_SCHEMA])

DELIVERY_SCHEMA = StructType(
    [
        *_fields(LongType(), "delivery_id", KEY_COLUMN, STAR_ID_COLUMN),
        *_fields(TimestampNTZType(), "fitted_at", "received_at"),
        *_fields(StringType(), RELEASE_COLUMN, CLASS_COLUMN),
        *_MEASURE_FIELDS,
    ]
)

VETTING_SCHEMA = StructType(
    [
        *_fields(LongType(), "vetting_id", KEY_COLUMN),
        *_fields(StringType(), CLASS_COLUMN),
        *_fields(TimestampNTZType(), "decided_at", "received_at"),
        *_fields(
            StringType(),
            "koi_disp_prov",
            "koi_comment",
            *get_measure_columns(RADIUS_RATIO_COLUMN),
        ),
    ]
)
