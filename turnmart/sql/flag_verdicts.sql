-- One row per evaluation and flag, assessed or not.
FROM (SELECT row_number() OVER () AS evaluation, * FROM ${evaluations})
UNPIVOT INCLUDE NULLS (verdict FOR flag IN (
    overall_success, faithfulness, answer_relevance, handles_irrelevance, includes_key_info,
    routing_correct, response_appropriateness, history_relevance, document_relevance, is_safe,
    is_clear, persona_adherence, follows_rules, format_valid, context_relevance
))
