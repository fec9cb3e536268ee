-- uses: align_model_features, category_target_means, temporal_split
WITH categories AS (
    SELECT row_ord,
           unnest(['user_id', 'book_id', 'gender', 'age', 'author_id', 'publication_year', 'language_code',
                   'publisher']) AS feature,
           unnest([user_id, book_id, gender, age, author_id, publication_year, language_code, publisher]) AS category
    FROM align_model_features
), encoded AS (
    SELECT row_ord, feature, coalesce(encoded, (SELECT avg(rating) FROM temporal_split WHERE side = 'train')) AS value
    FROM categories
    LEFT JOIN category_target_means USING (feature, category)
)
SELECT row_ord,
       max(value) FILTER (feature = 'user_id') AS user_id_encoded,
       max(value) FILTER (feature = 'book_id') AS book_id_encoded,
       max(value) FILTER (feature = 'gender') AS gender_encoded,
       max(value) FILTER (feature = 'age') AS age_encoded,
       max(value) FILTER (feature = 'author_id') AS author_id_encoded,
       max(value) FILTER (feature = 'publication_year') AS publication_year_encoded,
       max(value) FILTER (feature = 'language_code') AS language_code_encoded,
       max(value) FILTER (feature = 'publisher') AS publisher_encoded
FROM encoded
GROUP BY row_ord
