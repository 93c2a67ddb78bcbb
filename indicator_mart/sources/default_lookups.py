"""Lookups for a load that is given none: child development in Southeast Asia."""

from pyspark.sql import SparkSession

from indicator_mart import schemas
from indicator_mart.codes import FEMALE, MALE, TOTAL
from indicator_mart.sources.tables import Lookups, create_inline_table

# The indicator codes to load, by domain.
INDICATORS = {
    "Child Health": """
        CME_MRM0 CME_MRY0 CME_MRY0T4 CME_MRY1T4 CME_MRY5T14 CME_TMY0T4
        MNCH_DIARCARE MNCH_ORS MNCH_PNEUCARE MNCH_UHC""",
    "Maternal Health": "MNCH_ANC4 MNCH_CSEC MNCH_INSTDEL MNCH_MMR MNCH_SAB",
    "Nutrition": """
        NT_ANT_HAZ_NE2 NT_ANT_HAZ_NE2_MOD NT_ANT_WAZ_NE2 NT_ANT_WHZ_NE2 NT_ANT_WHZ_NE3
        NT_ANT_WHZ_PO2 NT_ANT_WHZ_PO2_MOD NT_BF_EIBF NT_BF_EXBF NT_BW_LBW NT_CF_MAD NT_CF_MDD
        NT_VAS_TWODOSE""",
    "Immunization": "IM_BCG IM_DTP3 IM_HEPB3 IM_MCV1 IM_MCV2 IM_POL3",
    "Education": """
        ED_15-24_LR ED_ANAR_L1 ED_ANAR_L2 ED_CR_L1 ED_CR_L2 ED_CR_L3 ED_MAT_L1 ED_READ_L1
        ED_ROFST_L1 ED_ROFST_L2 ED_ROFST_L3""",
    "Early Childhood Development": "ECD_CHLD_36-59M_EDU-PGM ECD_CHLD_LMPSL",
    "Child Protection": """
        MNCH_ABR MNCH_BIRTH18 PT_CHLD_1-14_PS-PSY-V_CGVR PT_CHLD_5-17_LBR_ECON
        PT_CHLD_5-17_LBR_ECON-HC PT_CHLD_DN PT_CHLD_Y0T4_REG PT_F_20-24_MRD_U15
        PT_F_20-24_MRD_U18 PT_ST_13-15_BUL_30-DYS""",
    "Poverty": """
        PV_CHLD_DPRV-L1-HS PV_CHLD_DPRV-L3-HS PV_CHLD_INCM-PL SPP_CHLD_SOC_PROT SPP_GDPPC
        SPP_GINI""",
    "Water & Sanitation": """
        WS_PPL_H-B WS_PPL_S-ALB WS_PPL_S-OD WS_PPL_S-SM WS_PPL_W-ALB WS_PPL_W-SM
        WS_SCH_H-B WS_SCH_S-B WS_SCH_W-B""",
    "Demographics": """
        DM_BRTS DM_FRATE_TOT DM_LIFE_EXP DM_POP_CHILD_PROP DM_POP_TOT DM_POP_U18 DM_POP_U5""",
    "Migration": """
        MG_INTERNAL_DISP_PERS MG_NEW_INTERNAL_DISP MG_RFGS_CNTRY_ASYLM MG_RFGS_CNTRY_ORIGIN""",
}
CATALOG = [
    (code, domain) for domain, codes in INDICATORS.items() for code in codes.split()
]

# Country code, region and income group.
COUNTRIES = [
    ("IDN", "Southeast Asia", "Upper Middle Income"),
    ("KHM", "Southeast Asia", "Lower Middle Income"),
    ("LAO", "Southeast Asia", "Lower Middle Income"),
    ("MMR", "Southeast Asia", "Low Income"),
    ("PHL", "Southeast Asia", "Lower Middle Income"),
    ("THA", "Southeast Asia", "Upper Middle Income"),
    ("VNM", "Southeast Asia", "Lower Middle Income"),
]

# Maps each domain to its programme.
PROGRAMMES = {
    "Child Health": "Child Development",
    "Maternal Health": "Child Development",
    "Nutrition": "Child Development",
    "Immunization": "Child Development",
    "Education": "Education",
    "Early Childhood Development": "Education",
    "Child Protection": "Child Protection",
    "Poverty": "Livelihood",
    "Water & Sanitation": "WASH",
    "Demographics": "Demographics",
    "Migration": "Migration",
}

# Maps each sex code to its display name.
SEXES = {FEMALE: "Female", MALE: "Male", TOTAL: "Total"}


def build_default_lookups(spark: SparkSession) -> Lookups:
    return Lookups(
        catalog=create_inline_table(spark, CATALOG, schemas.INDICATOR_CATALOG.schema),
        country_meta=create_inline_table(spark, COUNTRIES, schemas.COUNTRY_META.schema),
        programme_map=create_inline_table(
            spark, PROGRAMMES.items(), schemas.PROGRAMME_MAP.schema
        ),
        sex_codes=create_inline_table(spark, SEXES.items(), schemas.SEX_CODES.schema),
    )
