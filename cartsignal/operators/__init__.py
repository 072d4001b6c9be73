"""Feature operators: pure ``DataFrame -> DataFrame`` functions over the event log."""

from cartsignal.operators.approx import (
    brand_audience_size_approx,
    heavy_items_approx,
    sku_audience_size_approx,
    user_breadth_approx,
)
from cartsignal.operators.cleaning import Exclusions, action_window, clean_actions, cleaning_exclusions, exclusions
from cartsignal.operators.counts import (
    click_module_shares,
    click_share_columns,
    frequent_click_modules,
    hour_share_columns,
    mix_columns,
    weekday_share_columns,
    pair_action_counts,
    pair_summary,
    pair_summary_aggregates,
    pair_counts_trailing_windows,
    sku_action_mix,
    sku_conversion,
    sku_conversion_columns,
    user_action_mix,
    user_category_mix,
    user_hour_shares,
    user_time_profile,
    user_weekday_shares,
)
from cartsignal.operators.decay import (
    decayed_events,
    last_seen_aggregate,
    pair_decayed_counts,
    recency,
    recency_aggregates,
    recency_columns,
    sku_last_seen,
    sku_decayed_counts,
    user_decayed_counts,
)
from cartsignal.operators.pairs import (
    active_days,
    CART_GAP_TYPES,
    ORDER_GAP_TYPES,
    cart_gaps,
    gap_aggregates,
    gap_columns,
    newcomer_aggregates,
    newcomer_columns,
    newcomer_flags,
    order_gaps,
    pair_days,
    pair_share_rank,
    pair_vs_sku_mean,
    pair_vs_user_mean,
    pair_total,
    share_rank_aggregates,
    share_rank_columns,
    vs_user_mean_aggregates,
    vs_user_mean_columns,
    with_rank_in_user,
    ranks_of_totals,
    user_active_days,
    with_user_aggregates,
    repeat_orders,
)
from cartsignal.operators.quality import action_log_quality, sku_category_conflicts
from cartsignal.operators.recommend import candidate_recall, follow_counts, unseen_item_candidates
from cartsignal.operators.skus import audience_aggregates, sku_audience_stats, sku_brand_sales, sku_peak_day, sku_review_snapshot
from cartsignal.operators.users import (
    age_bucket,
    breadth_aggregates,
    user_brand_stats,
    user_breadth_stats,
    user_order_timing,
    user_peak_days,
    user_profile,
)

__all__ = [n for n in dir() if not n.startswith("_")]
