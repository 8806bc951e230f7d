"""Reference SQL of the jobs whose result SQL can state exactly.

Each statement sits in a .sql file beside this module, named for what it
computes, and reads the landed tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources

# Job name -> .sql file stating its result.
SQL_FILES: dict[str, str] = {
    "load_orders": "landed_orders",
    "drop_empty_baskets": "nonempty_baskets",
    "exclude_items": "baskets_without_extras",
    "dedupe_baskets": "first_occurrence_baskets",
    "apply_order_corrections": "current_order_versions",
    "prepare_orders": "cleaned_orders",
    "merge_order_updates": "cleaned_orders",
    "stream_clean_orders": "cleaned_orders",
    "dropped_orders_report": "quarantined_rows",
    "map_names_to_slugs": "slug_mapped_orders",
    "prepare_customer_orders": "customer_cleaned_orders",
    "unmapped_product_names": "unknown_display_names",
    "user_item_ratings": "user_item_shares",
    "split_orders": "hashed_split",
    "holdout_last_item": "last_item_holdout",
    "item_support": "item_popularity",
    "frequent_itemsets": "frequent_training_itemsets",
    "association_rules": "single_consequent_rules",
    "save_and_reload_rules": "single_consequent_rules",
    "multi_consequent_rules": "split_rules",
    "top_rules": "strongest_rules",
    "match_rules": "overlapping_rule_matches",
    "recommend_for_carts": "cart_top_consequents",
    "rule_hit_rate": "rule_hit_at_5",
    "compare_rule_metrics": "rule_metric_hit_rates",
    "item_lookup": "product_next_items_json",
    "train_basket_model": "product_next_items",
    "predict_carts": "cart_predictions",
    "serving_vs_offline_overlap": "offline_online_overlap",
    "index_users": "user_ids",
    "index_items": "item_ids",
    "interaction_matrix": "training_matrix",
    "link_holdout": "linked_cases",
    "user_top_items": "user_top_five",
    "user_lookup": "user_top_five_json",
    "user_hit_rate": "stand_in_hit_rate",
    "stream_user_profiles": "user_profile_rows",
    "template_from_orders": "order_template_measures",
    "lookup_profiles": "request_user_profiles",
    "list_users": "first_listed_users",
    "latest_lookups": "live_lookups",
    "parse_lookup": "lookup_entries",
    "known_user_recs": "known_user_lists",
    "cart_merge_recs": "merged_cart_lists",
    "recommend_requests": "request_answers",
    "stream_request_scoring": "request_answers_as_of",
    "recommend_requests_as_of": "request_answers_as_of",
    "match_percent": "match_percentages",
    "render_request_results": "request_display_rows",
    "enrich_recs": "enriched_entries",
    "cart_subtotal": "cart_prices",
    "list_products": "catalog_listing",
    "search_catalog": "catalog_search",
    "list_categories": "category_order",
    "category_affinity_matrix": "category_pair_affinities",
    "stream_daily_item_counts": "orders_per_date_and_item",
    "holdout_link_report": "case_link_counts",
}


def oracle_queries() -> dict[str, str]:
    pkg = resources.files("cartwise.plans")
    return {name: (pkg / f"{file}.sql").read_text() for name, file in SQL_FILES.items()}
