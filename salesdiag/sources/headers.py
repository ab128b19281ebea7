"""Header dictionary of the base extract and the column renames built on it.

Extracts come with the source system's legacy headers (mixed English and
Chinese, some with stray spaces). The reports read canonical snake_case names.
Renames are done by position in one ``select``, so they are simultaneous and
case-sensitive, and a rename that would produce two equal names is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 53 (canonical name, legacy header) pairs of the base extract, in column
# order. October to December carry an extra zero in the legacy header.
CANONICAL_TO_LEGACY: tuple[tuple[str, str], ...] = (
    ("areaad_position_cd", "AreaAD_Pos_Code"),
    ("ad_name", "AD_Name"),
    ("region", "Region"),
    ("rm_position_cd", "RM_POS"),
    ("rm_name", "RM_Name"),
    ("rm_base_province_name", "RM_Base Province"),
    ("rm_base_city_name", "RM_Base City"),
    ("dm_pos", "DM_POS"),
    ("dm_name", "DM_Name"),
    ("dm_base_province_name", "DM_Base Province"),
    ("dm_base_city_name", "DM_Base City"),
    ("mr_pos", "MR_Pos"),
    ("mr_name", "MR_Name"),
    ("mr_base_province_name", "MR_Base Province"),
    ("mr_base_city_name", "MR_Base City"),
    ("pt_group", "PT_Group"),
    ("hco_province_name", "省份"),
    ("hco_city_name", "城市"),
    ("hco_county_name", "区县"),
    ("hco_city_tier", "城市分级"),
    ("hco_cd", "医院编码"),
    ("hco_name", "医院名称"),
    ("hco_tier", "医院级别"),
    ("real_hco_cd", "医院或者药房"),
    ("real_hco_nm", "医院或者药房名称"),
    ("real_hco_type", "Y列的机构属性"),
    ("hco_segment", "Hos Segment"),
    ("hco_potential_value", "医院潜力"),
    ("hco_potential_decile", "医院潜力_Decile"),
    ("product_cd", "Brand"),
    ("lyq1_actual_sales", "2023Q1 Actual"),
    ("lyq2_actual_sales", "2023Q2 Actual"),
    ("lyq3_actual_sales", "2023Q3 Actual"),
    ("lyq4_actual_sales", "2023Q4 Actual"),
    ("r6m_actual_sales", "R6M Sales Actual"),
    ("mat_actual_sales", "MAT Sales Actual"),
    ("rq_actual_sales", "RQ Sales Actual"),
    ("tym1_actual_sales", "202401 Sales Actual"),
    ("tym2_actual_sales", "202402 Sales Actual"),
    ("tym3_actual_sales", "202403 Sales Actual"),
    ("tym4_actual_sales", "202404 Sales Actual"),
    ("tym5_actual_sales", "202405 Sales Actual"),
    ("tym6_actual_sales", "202406 Sales Actual"),
    ("tym7_actual_sales", "202407 Sales Actual"),
    ("tym8_actual_sales", "202408 Sales Actual"),
    ("tym9_actual_sales", "202409 Sales Actual"),
    ("tym10_actual_sales", "2024010 Sales Actual"),
    ("tym11_actual_sales", "2024011 Sales Actual"),
    ("tym12_actual_sales", "2024012 Sales Actual"),
    ("tyq1_target", "2024Q1 Target"),
    ("tyq2_target", "24Q2 Final Target"),
    ("fte", "FTE"),
    ("tyq1_actual_sales", "2024Q1 Actual"),
)

# Pinyin spelling used for the Chinese legacy headers when a table stores
# headers in plain form (lower case, underscores, ASCII only).
CHINESE_HEADER_PINYIN: dict[str, str] = {
    "省份": "sheng_fen",
    "城市": "cheng_shi",
    "区县": "qu_xian",
    "城市分级": "cheng_shi_fen_ji",
    "医院编码": "yi_yuan_bian_ma",
    "医院名称": "yi_yuan_ming_cheng",
    "医院级别": "yi_yuan_ji_bie",
    "医院或者药房": "yi_yuan_huo_zhe_yao_fang",
    "医院或者药房名称": "yi_yuan_huo_zhe_yao_fang_ming_cheng",
    "Y列的机构属性": "y_lie_de_ji_gou_shu_xing",
    "医院潜力": "yi_yuan_qian_li",
    "医院潜力_Decile": "yi_yuan_qian_li_decile",
}

CANONICAL_COLUMNS: tuple[str, ...] = tuple(c for c, _ in CANONICAL_TO_LEGACY)
LEGACY_TO_CANONICAL: dict[str, str] = {legacy: canon for canon, legacy in CANONICAL_TO_LEGACY}


def plain_header(header: str) -> str:
    """Plain form of a legacy header: trimmed, lower case, spaces as ``_``,
    ``x`` before a leading digit; Chinese headers by their pinyin."""
    h = header.strip()
    if h in CHINESE_HEADER_PINYIN:
        return CHINESE_HEADER_PINYIN[h]
    h = re.sub(r"\s+", "_", h.lower())
    if h[:1].isdigit():
        h = "x" + h
    return h


PLAIN_TO_CANONICAL: dict[str, str] = {
    plain_header(legacy): canon for canon, legacy in CANONICAL_TO_LEGACY
}


def trim_header(header: str) -> str:
    """Header without leading and trailing white space (ideographic space included)."""
    return header.strip()


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact name; unmapped columns keep theirs.

    Fails, naming them, when two result columns would be equal.
    """
    new_names = [mapping.get(c, c) for c in df.columns]
    seen: dict[str, int] = {}
    for n in new_names:
        seen[n] = seen.get(n, 0) + 1
    dupes = sorted(n for n, k in seen.items() if k > 1)
    if dupes:
        raise ValueError(f"renaming gives duplicate column names: {', '.join(dupes)}")
    # Select by position so that equal-looking names cannot be confused.
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, new_names)])


def map_columns(df: DataFrame, plain: bool = True) -> DataFrame:
    """Legacy to canonical names. ``plain`` selects headers stored in plain form,
    otherwise the legacy header text (trimmed) is matched."""
    if plain:
        return rename_columns(df, PLAIN_TO_CANONICAL)
    mapping = {c: LEGACY_TO_CANONICAL[c.strip()] for c in df.columns if c.strip() in LEGACY_TO_CANONICAL}
    return rename_columns(df, mapping)


def unmap_columns(df: DataFrame, plain: bool = True) -> DataFrame:
    """Inverse of :func:`map_columns`: canonical names back to legacy headers."""
    if plain:
        inverse = {canon: p for p, canon in PLAIN_TO_CANONICAL.items()}
    else:
        inverse = dict(CANONICAL_TO_LEGACY)
    return rename_columns(df, inverse)
